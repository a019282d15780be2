-- The fact rows in scope, once with the payer's and once with the receiver's region and age group.
WITH facts AS (${facts_in_scope}),
sides AS (
    SELECT 'Payer' AS role, id_usuario_pagador AS id_usuario, id_regiao_pagador AS id_regiao, * FROM facts
    UNION ALL
    SELECT 'Receiver', id_usuario_recebedor, id_regiao_recebedor, * FROM facts
)
SELECT anomes, role, regiao AS region, faixa_etaria AS age_group, quantidade_transacoes, valor_total
FROM sides JOIN mart_user USING (id_usuario) JOIN mart_region USING (id_regiao)
