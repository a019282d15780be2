-- Every cell of the clean rows with its sums.
SELECT anomes, ${profile_columns},
       TRY_CAST(sum(quantidade) AS BIGINT) AS quantidade_transacoes,
       TRY_CAST(sum(valor) AS DECIMAL(18, 2)) AS valor_total
FROM (${clean_rows})
GROUP BY ALL
