-- The clean table of the 2023 extract after the 2024 extract has replaced the months of 2024.
WITH offered AS (
    SELECT *, source_table = 'extract_2024' AS is_new,
           bool_or(source_table = 'extract_2024') OVER (PARTITION BY anomes) AS reloaded
    FROM (${clean_rows_by_source})
    WHERE source_table = 'extract_2023' OR anomes BETWEEN '202401' AND '202412'
)
SELECT anomes,
       CASE WHEN NOT reloaded THEN 'kept' WHEN bool_and(is_new) THEN 'added' ELSE 'replaced' END AS outcome,
       count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new = reloaded) AS rows_after,
       (sum(quantidade) FILTER (is_new = reloaded))::BIGINT AS total_transactions,
       (sum(valor) FILTER (is_new = reloaded))::DECIMAL(28, 2) AS total_value_brl
FROM offered
GROUP BY anomes, reloaded
