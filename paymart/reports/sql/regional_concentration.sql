-- The concentration view in scope, under the report's names.
SELECT anomes, role_pt: papel, region: regiao, value_share: share_valor, transaction_share: share_quantidade,
       value_rank: rank_valor, transaction_rank: rank_quantidade,
       cumulative_value_share: cumulative_share_valor, cumulative_transaction_share: cumulative_share_quantidade
FROM (${concentration_view})
WHERE anomes BETWEEN '202301' AND '202412'
ORDER BY anomes, papel, rank_valor, regiao NULLS LAST
