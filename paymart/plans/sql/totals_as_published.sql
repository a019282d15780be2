-- The feed's monthly totals at the start of each quarter.
WITH cutoffs AS (
    SELECT unnest(generate_series(DATE '2023-04-01', DATE '2025-07-01', INTERVAL 3 MONTH))::DATE AS cutoff_date
)
SELECT cutoff_date, anomes, count(*) AS live_cells, ${fact_totals}
FROM (${cell_versions})
JOIN cutoffs ON valid_from < cutoff_date AND (valid_to IS NULL OR valid_to >= cutoff_date)
GROUP BY ALL
