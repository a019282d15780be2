-- Each dataset's rows with faulty periods.
SELECT dataset, count(is_row) AS row_count, count(is_row) - count(anomes) AS null_periods,
       count(*) FILTER (anomes NOT BETWEEN '202301' AND '202412') AS rows_outside_scope,
       count(*) FILTER (NOT regexp_full_match(anomes, '[0-9]{6}')) AS invalid_format,
       count(*) FILTER (regexp_full_match(anomes, '[0-9]{6}') AND anomes[5:6] NOT BETWEEN '01' AND '12')
           AS invalid_month
FROM (${dataset_periods})
GROUP BY dataset
