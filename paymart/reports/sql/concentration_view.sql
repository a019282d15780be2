-- Regional shares and ranks of the stored star, for all periods.
WITH sides AS (
    SELECT anomes, 'Pagador' AS papel, regiao, valor_total AS valor, quantidade_transacoes AS quantidade
    FROM mart_fact JOIN mart_time USING (id_tempo) JOIN mart_region ON id_regiao_pagador = id_regiao
    UNION ALL
    SELECT anomes, 'Recebedor', regiao, valor_total, quantidade_transacoes
    FROM mart_fact JOIN mart_time USING (id_tempo) JOIN mart_region ON id_regiao_recebedor = id_regiao
)
SELECT * FROM (${shares_of_sides})
