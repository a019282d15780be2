-- Monthly transactions by payer age group, with a column per receiver age group.
WITH pairs AS (
    SELECT anomes, payer.faixa_etaria AS payer_age_group, coalesce(receiver.faixa_etaria, '') AS target,
           coalesce(quantidade_transacoes, 0) AS payments
    FROM (${facts_in_scope})
    JOIN mart_user payer ON id_usuario_pagador = payer.id_usuario
    JOIN mart_user receiver ON id_usuario_recebedor = receiver.id_usuario
)
SELECT anomes, payer_age_group,
       sum(if(target = '<20', payments, 0))::BIGINT AS to_under_20,
       sum(if(target = '20–29', payments, 0))::BIGINT AS to_20_29,
       sum(if(target = '30–39', payments, 0))::BIGINT AS to_30_39,
       sum(if(target = '40–49', payments, 0))::BIGINT AS to_40_49,
       sum(if(target = '50–59', payments, 0))::BIGINT AS to_50_59,
       sum(if(target = '60+', payments, 0))::BIGINT AS to_60_plus,
       sum(if(target = 'Not informed', payments, 0))::BIGINT AS to_not_informed,
       sum(if(target IN ('<20', '20–29', '30–39', '40–49', '50–59', '60+', 'Not informed'), 0, payments))::BIGINT
           AS to_other
FROM pairs
GROUP BY ALL
