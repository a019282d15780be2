-- The 25 busiest pairs of payer and receiver age group.
SELECT payer.faixa_etaria AS payer_age_group, receiver.faixa_etaria AS receiver_age_group, ${fact_totals}
FROM (${facts_in_scope})
JOIN mart_user payer ON id_usuario_pagador = payer.id_usuario
JOIN mart_user receiver ON id_usuario_recebedor = receiver.id_usuario
GROUP BY ALL
ORDER BY total_transactions DESC NULLS LAST, payer_age_group NULLS LAST, receiver_age_group NULLS LAST
LIMIT 25
