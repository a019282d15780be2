-- Monthly totals and ranks of the payer age groups.
SELECT anomes, faixa_etaria AS payer_age_group, ${fact_totals},
       (dense_rank() OVER (PARTITION BY anomes ORDER BY sum(quantidade_transacoes) DESC NULLS LAST))::INTEGER
           AS transaction_rank
FROM (${facts_in_scope}) JOIN mart_user ON id_usuario_pagador = id_usuario
GROUP BY anomes, faixa_etaria
