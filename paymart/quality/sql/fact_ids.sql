-- Every id of every fact row, with the dimension that it points to.
SELECT fk_column, dimension, member_id, quantidade_transacoes, valor_total
FROM mart_fact UNPIVOT INCLUDE NULLS (member_id FOR fk_column IN (COLUMNS('^id_')))
JOIN (
    VALUES ('id_tempo', 'mart_time'), ('id_usuario_pagador', 'mart_user'), ('id_usuario_recebedor', 'mart_user'),
           ('id_regiao_pagador', 'mart_region'), ('id_regiao_recebedor', 'mart_region'),
           ('id_natureza', 'mart_nature'), ('id_finalidade', 'mart_purpose'), ('id_forma_iniciacao', 'mart_channel')
) links(fk_column, dimension) USING (fk_column)
