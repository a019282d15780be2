-- The 30 busiest combinations of payer age group, nature and purpose.
SELECT faixa_etaria AS payer_age_group, natureza AS nature, finalidade AS purpose, ${fact_totals}
FROM (${facts_in_scope})
JOIN mart_user ON id_usuario_pagador = id_usuario
JOIN mart_nature USING (id_natureza)
JOIN mart_purpose USING (id_finalidade)
GROUP BY ALL
ORDER BY total_transactions DESC NULLS LAST, payer_age_group NULLS LAST, nature NULLS LAST, purpose NULLS LAST
LIMIT 30
