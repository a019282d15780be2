-- Every stored fact row once, with the least labels of its ids.
WITH periods AS (SELECT id_tempo, min(anomes) AS anomes FROM mart_time GROUP BY ALL),
users AS (
    SELECT DISTINCT ON (id_usuario) * FROM mart_user ORDER BY tipo_pessoa NULLS LAST, faixa_etaria NULLS LAST
),
regions AS (SELECT id_regiao, min(regiao) AS regiao FROM mart_region GROUP BY ALL),
natures AS (SELECT id_natureza, min(natureza) AS nature FROM mart_nature GROUP BY ALL),
purposes AS (SELECT id_finalidade, min(finalidade) AS purpose FROM mart_purpose GROUP BY ALL),
channels AS (SELECT id_forma_iniciacao, min(forma_iniciacao) AS channel FROM mart_channel GROUP BY ALL)
SELECT anomes,
       payer.tipo_pessoa AS payer_person_type, payer.faixa_etaria AS payer_age_group, origin.regiao AS payer_region,
       receiver.tipo_pessoa AS receiver_person_type, receiver.faixa_etaria AS receiver_age_group,
       destination.regiao AS receiver_region, nature, purpose, channel, quantidade_transacoes, valor_total
FROM mart_fact
LEFT JOIN periods USING (id_tempo)
LEFT JOIN users payer ON id_usuario_pagador = payer.id_usuario
LEFT JOIN users receiver ON id_usuario_recebedor = receiver.id_usuario
LEFT JOIN regions origin ON id_regiao_pagador = origin.id_regiao
LEFT JOIN regions destination ON id_regiao_recebedor = destination.id_regiao
LEFT JOIN natures USING (id_natureza)
LEFT JOIN purposes USING (id_finalidade)
LEFT JOIN channels USING (id_forma_iniciacao)
