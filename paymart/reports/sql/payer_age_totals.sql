-- Totals per payer age group.
SELECT faixa_etaria AS payer_age_group, ${fact_totals}
FROM (${facts_in_scope}) JOIN mart_user ON id_usuario_pagador = id_usuario
GROUP BY ALL
ORDER BY total_transactions DESC NULLS LAST, payer_age_group NULLS LAST
