-- Each payer age group's payments by the class of their purpose.
WITH classes AS (
    SELECT faixa_etaria AS payer_age_group,
           CASE WHEN finalidade IN ('ALIMENTAÇÃO', 'MORADIA', 'TRANSPORTE', 'SAÚDE', 'EDUCAÇÃO') THEN 'essential'
                WHEN finalidade IN ('COMPRA', 'LAZER') THEN 'non_essential'
                ELSE 'unclassified' END AS spending_class,
           ${fact_totals}
    FROM (${facts_in_scope}) JOIN mart_user ON id_usuario_pagador = id_usuario JOIN mart_purpose USING (id_finalidade)
    GROUP BY ALL
)
SELECT *,
       if(sum(total_value_brl) OVER age = 0, 0, total_value_brl::DOUBLE / sum(total_value_brl) OVER age) AS value_share
FROM classes
WINDOW age AS (PARTITION BY payer_age_group)
