-- Each dataset's range of periods, and whether it lies in scope.
SELECT dataset, min(anomes) AS min_anomes, max(anomes) AS max_anomes, count(is_row) AS row_count,
       coalesce(bool_and(anomes BETWEEN '202301' AND '202412'), false) AS passed
FROM (${dataset_periods})
GROUP BY dataset
