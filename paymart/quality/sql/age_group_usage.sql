-- The stored age groups, whether they are allowed, and the fact rows behind them.
WITH labels AS (SELECT faixa_etaria, count(*) AS members, list(id_usuario) AS ids FROM mart_user GROUP BY ALL)
SELECT faixa_etaria, members,
       faixa_etaria IN ('<20', '20–29', '30–39', '40–49', '50–59', '60+', 'Not informed') AS allowed,
       (SELECT count(*) FROM mart_fact WHERE list_contains(ids, id_usuario_pagador)) AS payer_fact_rows,
       (SELECT count(*) FROM mart_fact WHERE list_contains(ids, id_usuario_recebedor)) AS receiver_fact_rows
FROM labels
