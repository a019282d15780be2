-- Each channel's monthly share within an age group and overall.
WITH totals AS (
    SELECT anomes, faixa_etaria AS payer_age_group, forma_iniciacao AS channel,
           sum(quantidade_transacoes)::BIGINT AS total_transactions,
           sum(sum(quantidade_transacoes)) OVER (PARTITION BY anomes, faixa_etaria) AS of_group,
           sum(sum(quantidade_transacoes)) OVER (PARTITION BY anomes, forma_iniciacao) AS of_channel,
           sum(sum(quantidade_transacoes)) OVER (PARTITION BY anomes) AS of_month
    FROM (${facts_in_scope})
    JOIN mart_user ON id_usuario_pagador = id_usuario
    JOIN mart_channel USING (id_forma_iniciacao)
    GROUP BY anomes, faixa_etaria, forma_iniciacao
)
SELECT * EXCLUDE (of_group, of_channel, of_month),
       if(of_group = 0, 0, total_transactions / of_group) AS group_share,
       if(of_month = 0, 0, of_channel / of_month) AS overall_share
FROM totals
