-- The monthly rate of each kind of faulty clean row.
WITH counts AS (
    SELECT anomes, count(*) AS row_count,
           count(*) - count(valor) AS null_value,
           count(*) - count(quantidade) AS null_quantity,
           count(*) FILTER (valor < 0 OR quantidade < 0) AS negative_measure,
           count(*) FILTER (pag_regiao = 'NOT INFORMED') AS unknown_payer_region
    FROM (${clean_rows})
    GROUP BY anomes
),
rules AS (
    SELECT *, if(rule_name = 'unknown_payer_region', 5, 1) AS per_hundred
    FROM counts UNPIVOT (bad_rows FOR rule_name IN (null_value, null_quantity, negative_measure, unknown_payer_region))
)
SELECT anomes, rule_name, row_count, bad_rows, bad_rows / row_count AS bad_rate, per_hundred / 100 AS threshold,
       100 * bad_rows > per_hundred * row_count AS alert
FROM rules
