-- The number of rows in each table.
SELECT 'bronze' AS layer, 'extract_2023' AS table_name, count(*) AS row_count FROM extract_2023
UNION ALL SELECT 'bronze', 'extract_2024', count(*) FROM extract_2024
UNION ALL SELECT 'silver', 'clean', count(*) FROM (${clean_rows})
UNION ALL SELECT 'gold', 'mart_fact', count(*) FROM mart_fact
UNION ALL SELECT 'gold', 'mart_time', count(*) FROM mart_time
UNION ALL SELECT 'gold', 'mart_user', count(*) FROM mart_user
UNION ALL SELECT 'gold', 'mart_region', count(*) FROM mart_region
UNION ALL SELECT 'gold', 'mart_nature', count(*) FROM mart_nature
UNION ALL SELECT 'gold', 'mart_purpose', count(*) FROM mart_purpose
UNION ALL SELECT 'gold', 'mart_channel', count(*) FROM mart_channel
