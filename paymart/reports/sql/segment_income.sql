-- Yearly payer segments with the latest indicators known by that year.
WITH segments AS (
    SELECT ano, regiao, faixa_etaria, sum(quantidade_transacoes)::BIGINT AS total_transactions,
           (dense_rank() OVER (PARTITION BY ano ORDER BY sum(quantidade_transacoes) DESC NULLS LAST))::INTEGER
               AS activity_rank
    FROM (${facts_in_scope})
    JOIN mart_region ON id_regiao_pagador = id_regiao
    JOIN mart_user ON id_usuario_pagador = id_usuario
    GROUP BY ano, regiao, faixa_etaria
)
SELECT s.ano, s.regiao AS payer_region, s.faixa_etaria AS payer_age_group, total_transactions, activity_rank,
       i.ano AS indicator_year, populacao AS population, renda_media AS mean_income,
       CASE WHEN populacao > 0 THEN total_transactions / populacao END AS transactions_per_person
FROM segments s
LEFT JOIN region_indicators i ON s.regiao = i.regiao AND s.faixa_etaria = i.faixa_etaria AND i.ano <= s.ano
QUALIFY row_number() OVER (PARTITION BY s.ano, s.regiao, s.faixa_etaria ORDER BY i.ano DESC) = 1
