-- Regional sums, shares and ranks of a relation named sides, which holds each payment once per role.
WITH regional AS (
    SELECT anomes, papel, regiao,
           sum(valor)::DECIMAL(28, 2) AS valor_total_regiao,
           sum(quantidade)::BIGINT AS quantidade_transacoes_regiao,
           sum(sum(valor)) OVER (PARTITION BY anomes, papel) AS valor_total_nacional,
           (sum(sum(quantidade)) OVER (PARTITION BY anomes, papel))::BIGINT AS quantidade_transacoes_nacional
    FROM sides
    GROUP BY anomes, papel, regiao
),
shares AS (
    SELECT *,
           if(valor_total_nacional = 0, 0, valor_total_regiao::DOUBLE / valor_total_nacional::DOUBLE) AS share_valor,
           if(quantidade_transacoes_nacional = 0, 0, quantidade_transacoes_regiao / quantidade_transacoes_nacional)
               AS share_quantidade
    FROM regional
)
SELECT *,
       (dense_rank() OVER (nation ORDER BY valor_total_regiao DESC NULLS LAST))::INTEGER AS rank_valor,
       (dense_rank() OVER (nation ORDER BY quantidade_transacoes_regiao DESC NULLS LAST))::INTEGER AS rank_quantidade,
       sum(share_valor) OVER (nation ORDER BY valor_total_regiao DESC NULLS LAST, regiao NULLS LAST)
           AS cumulative_share_valor,
       sum(share_quantidade) OVER (nation ORDER BY quantidade_transacoes_regiao DESC NULLS LAST, regiao NULLS LAST)
           AS cumulative_share_quantidade
FROM shares
WINDOW nation AS (PARTITION BY anomes, papel)
