-- Rows, transactions and value of each period in the raw, clean and fact layers.
WITH raw AS (
    SELECT anomes::VARCHAR AS anomes, count(*) AS row_count, ${clean_totals}
    FROM (SELECT anomes, quantidade, ${money} AS valor FROM (${raw_rows}))
    GROUP BY ALL
),
clean AS (SELECT anomes, count(*) AS row_count, ${clean_totals} FROM (${clean_rows}) GROUP BY ALL),
fact AS (SELECT anomes, count(*) AS row_count, ${fact_totals} FROM (${star_cells}) GROUP BY ALL)
SELECT anomes,
       raw.row_count AS raw_rows, coalesce(clean.row_count, 0) AS clean_rows, coalesce(fact.row_count, 0) AS fact_rows,
       raw.total_transactions AS raw_transactions, clean.total_transactions AS clean_transactions,
       fact.total_transactions AS fact_transactions,
       raw.total_value_brl AS raw_value, clean.total_value_brl AS clean_value, fact.total_value_brl AS fact_value,
       CASE WHEN anomes IS NULL OR anomes NOT BETWEEN '202301' AND '202412' THEN 'out_of_scope'
            WHEN raw_rows = clean_rows
                 AND raw_transactions IS NOT DISTINCT FROM clean_transactions
                 AND raw_transactions IS NOT DISTINCT FROM fact_transactions
                 AND raw_value IS NOT DISTINCT FROM clean_value
                 AND raw_value IS NOT DISTINCT FROM fact_value THEN 'balanced'
            ELSE 'differs' END AS status
FROM raw LEFT JOIN clean USING (anomes) LEFT JOIN fact USING (anomes)
