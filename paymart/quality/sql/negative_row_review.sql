-- Negative clean rows per period. The nth copy of one is a reversal if there is an nth copy of its opposite.
WITH numbered AS (
    SELECT anomes, (${profile}) AS profile, valor, quantidade, (valor < 0 OR quantidade < 0) IS TRUE AS is_negative,
           row_number() OVER (PARTITION BY anomes, ${profile}, valor, quantidade) AS copy_no
    FROM (SELECT anomes, ${profile_columns}, valor, quantidade FROM (${clean_rows}))
)
SELECT negative.anomes, count(*) AS negative_rows, count(original.anomes) AS reversals,
       coalesce(sum(negative.quantidade) FILTER (original.anomes IS NULL), 0)::BIGINT AS unexplained_transactions,
       coalesce(sum(negative.valor) FILTER (original.anomes IS NULL), 0)::DECIMAL(28, 2) AS unexplained_value
FROM (FROM numbered WHERE is_negative) negative
LEFT JOIN (FROM numbered WHERE NOT is_negative) original
    ON original.anomes = negative.anomes AND original.profile = negative.profile
    AND original.copy_no = negative.copy_no
    AND original.valor IS NOT DISTINCT FROM -negative.valor
    AND original.quantidade IS NOT DISTINCT FROM -negative.quantidade
GROUP BY negative.anomes
