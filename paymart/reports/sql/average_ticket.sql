-- The mean payment by nature and person types, over the rows that have both measures.
SELECT natureza AS nature, payer.tipo_pessoa AS payer_person_type, receiver.tipo_pessoa AS receiver_person_type,
       ${fact_totals},
       CASE WHEN sum(quantidade_transacoes) > 0 THEN sum(valor_total)::DOUBLE / sum(quantidade_transacoes) END
           AS average_ticket
FROM (${facts_in_scope})
JOIN mart_nature USING (id_natureza)
JOIN mart_user payer ON id_usuario_pagador = payer.id_usuario
JOIN mart_user receiver ON id_usuario_recebedor = receiver.id_usuario
WHERE quantidade_transacoes IS NOT NULL AND valor_total IS NOT NULL
GROUP BY ALL
