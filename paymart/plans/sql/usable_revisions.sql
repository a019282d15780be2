-- The dated corrections and withdrawals in scope, each once, with their cells.
WITH raw AS (SELECT DISTINCT * FROM revision_feed WHERE published_at IS NOT NULL AND change_kind IN ('U', 'D'))
SELECT anomes, ${profile_columns}, quantidade AS quantidade_transacoes, valor AS valor_total,
       revision_id, published_at, received_at, change_kind
FROM (${cleaned})
