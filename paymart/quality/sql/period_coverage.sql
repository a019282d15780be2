-- The periods that the time dimension has and lacks.
WITH periods AS (SELECT DISTINCT anomes FROM mart_time WHERE anomes IS NOT NULL),
calendar AS (
    SELECT strftime(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)), '%Y%m') AS anomes
)
SELECT min(anomes) AS min_anomes, max(anomes) AS max_anomes, count(*) AS distinct_months,
       count(*) FILTER (anomes NOT BETWEEN '202301' AND '202412') AS outside_scope,
       (SELECT count(*) FROM calendar ANTI JOIN periods USING (anomes)) AS missing_months,
       (SELECT count(DISTINCT anomes) FROM (${clean_rows}) ANTI JOIN periods USING (anomes)) AS unmatched_clean_periods
FROM periods
