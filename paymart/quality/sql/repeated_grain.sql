-- The id combinations on more than one fact row.
SELECT * EXCLUDE (quantidade_transacoes, valor_total), count(*) AS row_count,
       count(DISTINCT (quantidade_transacoes, valor_total)) AS distinct_figures
FROM mart_fact
GROUP BY ALL
HAVING count(*) > 1
