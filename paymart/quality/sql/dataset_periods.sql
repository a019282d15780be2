-- The period of every raw and clean row. A dataset without rows still appears, with a null is_row.
SELECT *
FROM (VALUES ('extract_2023'), ('extract_2024'), ('clean')) datasets(dataset)
LEFT JOIN (
    SELECT source_table AS dataset, anomes::VARCHAR AS anomes, true AS is_row FROM (${raw_rows})
    UNION ALL
    SELECT 'clean', anomes, true FROM (${clean_rows})
) USING (dataset)
