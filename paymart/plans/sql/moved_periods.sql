-- The periods of the standard scope and of 202303 to 202502, with their figures after a full rebuild for the latter.
WITH raw AS (${raw_rows}),
cells AS (
    SELECT anomes, ${profile_columns}, count(*) AS clean_rows,
           TRY_CAST(sum(quantidade) AS BIGINT) AS quantidade_transacoes,
           TRY_CAST(sum(valor) AS DECIMAL(18, 2)) AS valor_total
    FROM (${standardised}) GROUP BY ALL
)
SELECT anomes, if(anomes <= '202412', 'kept', 'added') AS outcome, sum(clean_rows)::BIGINT AS clean_rows,
       count(*) AS fact_rows, 1::BIGINT AS time_members, ${fact_totals}
FROM cells WHERE anomes BETWEEN '202303' AND '202502' GROUP BY anomes
UNION ALL
SELECT DISTINCT anomes, 'retired', 0, 0, 0, NULL::BIGINT, NULL::DECIMAL(28, 2)
FROM cells WHERE anomes >= '202301' AND anomes < '202303'
