-- The region ids of the fact that are stored with the opposite role, and never with that in which they are used.
SELECT fk_column, member_id, count(*) AS fact_rows, ${fact_totals}
FROM (${fact_ids})
SEMI JOIN mart_region opposite
    ON member_id = opposite.id_regiao AND opposite.papel = if(fk_column = 'id_regiao_pagador', 'Recebedor', 'Pagador')
ANTI JOIN mart_region fitting
    ON member_id = fitting.id_regiao AND fitting.papel = if(fk_column = 'id_regiao_pagador', 'Pagador', 'Recebedor')
WHERE dimension = 'mart_region'
GROUP BY ALL
