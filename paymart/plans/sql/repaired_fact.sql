-- The stored fact with -1 for every unknown id, summed to one row per combination of ids.
SELECT if(id_tempo IN (SELECT id_tempo FROM mart_time), id_tempo, -1) AS id_tempo,
       if(id_usuario_pagador IN (SELECT id_usuario FROM mart_user), id_usuario_pagador, -1) AS id_usuario_pagador,
       if(id_usuario_recebedor IN (SELECT id_usuario FROM mart_user), id_usuario_recebedor, -1) AS id_usuario_recebedor,
       if(id_regiao_pagador IN (SELECT id_regiao FROM mart_region), id_regiao_pagador, -1) AS id_regiao_pagador,
       if(id_regiao_recebedor IN (SELECT id_regiao FROM mart_region), id_regiao_recebedor, -1) AS id_regiao_recebedor,
       if(id_natureza IN (SELECT id_natureza FROM mart_nature), id_natureza, -1) AS id_natureza,
       if(id_finalidade IN (SELECT id_finalidade FROM mart_purpose), id_finalidade, -1) AS id_finalidade,
       if(id_forma_iniciacao IN (SELECT id_forma_iniciacao FROM mart_channel), id_forma_iniciacao, -1)
           AS id_forma_iniciacao,
       TRY_CAST(sum(quantidade_transacoes) AS BIGINT) AS quantidade_transacoes,
       TRY_CAST(sum(valor_total) AS DECIMAL(18, 2)) AS valor_total,
       count(*) AS source_rows
FROM mart_fact
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
