-- Each payer region's four leading purposes by value in December 2024.
SELECT regiao AS payer_region, finalidade AS purpose, ${fact_totals},
       (dense_rank() OVER (PARTITION BY regiao ORDER BY sum(valor_total) DESC NULLS LAST))::INTEGER AS value_rank
FROM (${facts_in_scope}) JOIN mart_region ON id_regiao_pagador = id_regiao JOIN mart_purpose USING (id_finalidade)
WHERE anomes = '202412'
GROUP BY regiao, finalidade
QUALIFY value_rank <= 4
