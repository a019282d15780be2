-- Totals from each region to each region.
SELECT origin.regiao AS payer_region, destination.regiao AS receiver_region, ${fact_totals}
FROM (${facts_in_scope})
JOIN mart_region origin ON id_regiao_pagador = origin.id_regiao
JOIN mart_region destination ON id_regiao_recebedor = destination.id_regiao
GROUP BY ALL
