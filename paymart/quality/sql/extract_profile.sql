-- The position, type, nulls and distinct values of each column of the extracts.
WITH fields AS (
    SELECT 'extract_2023' AS source_table, column_name, column_type, row_number() OVER () AS place
    FROM (DESCRIBE extract_2023)
    UNION ALL
    SELECT 'extract_2024', column_name, column_type, row_number() OVER () FROM (DESCRIBE extract_2024)
),
counts AS (
    SELECT source_table, column_name, count(*) AS entries, count(entry) AS filled, count(DISTINCT entry) AS different
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (${raw_rows}))
    UNPIVOT INCLUDE NULLS (entry FOR column_name IN (COLUMNS(* EXCLUDE (source_table))))
    GROUP BY ALL
)
SELECT source_table, column_name, place::INTEGER AS column_position,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS data_type,
       coalesce(entries, 0) AS row_count, coalesce(entries - filled, 0) AS null_count,
       coalesce(different, 0) AS distinct_count
FROM fields LEFT JOIN counts USING (source_table, column_name)
