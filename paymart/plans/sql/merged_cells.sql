-- The cells of both extracts, and what merging the second into the star of the first does to each.
SELECT anomes, ${profile_columns},
       TRY_CAST(sum(quantidade) AS BIGINT) AS quantidade_transacoes,
       TRY_CAST(sum(valor) AS DECIMAL(18, 2)) AS valor_total,
       CASE WHEN max(source_table) = 'extract_2023' THEN 'kept'
            WHEN min(source_table) = 'extract_2024' THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM (${clean_rows_by_source})
GROUP BY ALL
