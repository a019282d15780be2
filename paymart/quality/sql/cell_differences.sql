-- The cells on which the extracts disagree, in the periods that both report.
WITH cells AS (
    SELECT source_table, anomes, ${profile_columns}, ${clean_totals} FROM (${clean_rows_by_source}) GROUP BY ALL
),
older AS (SELECT * FROM cells WHERE source_table = 'extract_2023'),
newer AS (SELECT * FROM cells WHERE source_table = 'extract_2024')
SELECT anomes, ${profile},
       CASE WHEN newer.source_table IS NULL THEN 'only_2023'
            WHEN older.source_table IS NULL THEN 'only_2024'
            ELSE 'changed' END AS difference,
       older.total_transactions AS transactions_2023, older.total_value_brl AS value_2023,
       newer.total_transactions AS transactions_2024, newer.total_value_brl AS value_2024
FROM older FULL JOIN newer USING (anomes, ${profile})
WHERE anomes IN (SELECT anomes FROM older INTERSECT SELECT anomes FROM newer)
  AND (difference <> 'changed' OR transactions_2023 IS DISTINCT FROM transactions_2024
       OR value_2023 IS DISTINCT FROM value_2024)
