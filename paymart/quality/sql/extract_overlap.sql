-- Repeated and shared raw rows per period.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY raw) AS copy_no FROM (${raw_rows}) raw
),
paired AS (
    SELECT * EXCLUDE (source_table),
           bool_or(source_table = 'extract_2023') AS in_2023, bool_or(source_table = 'extract_2024') AS in_2024
    FROM numbered
    GROUP BY ALL
)
SELECT anomes,
       count(*) FILTER (in_2023) AS rows_2023,
       count(*) FILTER (in_2024) AS rows_2024,
       count(*) FILTER (in_2023 AND copy_no > 1) AS repeats_2023,
       count(*) FILTER (in_2024 AND copy_no > 1) AS repeats_2024,
       count(*) FILTER (in_2023 AND in_2024) AS shared_rows,
       coalesce(sum(quantidade) FILTER (in_2023 AND in_2024), 0)::BIGINT AS shared_transactions
FROM paired
GROUP BY anomes
