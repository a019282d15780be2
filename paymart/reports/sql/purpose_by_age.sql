-- December 2024 by payer age group and the six leading purposes.
WITH uses AS (
    SELECT faixa_etaria, finalidade, quantidade_transacoes,
           sum(quantidade_transacoes) OVER (PARTITION BY finalidade) AS overall
    FROM (${facts_in_scope}) JOIN mart_user ON id_usuario_pagador = id_usuario JOIN mart_purpose USING (id_finalidade)
    WHERE anomes = '202412'
),
placed AS (SELECT *, dense_rank() OVER (ORDER BY overall DESC NULLS LAST, finalidade NULLS LAST) AS place FROM uses)
SELECT faixa_etaria AS payer_age_group,
       coalesce(CASE WHEN place <= 6 THEN finalidade END, 'Other') AS purpose_group,
       sum(quantidade_transacoes)::BIGINT AS total_transactions
FROM placed
GROUP BY ALL
ORDER BY payer_age_group NULLS LAST, total_transactions DESC NULLS LAST, purpose_group
