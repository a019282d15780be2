-- Monthly shares and ranks of the purposes, which stand in for the regions of a single role.
WITH sides AS (
    SELECT anomes, 'any' AS papel, finalidade AS regiao, valor_total AS valor, quantidade_transacoes AS quantidade
    FROM (${facts_in_scope}) JOIN mart_purpose USING (id_finalidade)
)
SELECT anomes, purpose: regiao, value_share: share_valor, transaction_share: share_quantidade,
       value_rank: rank_valor, transaction_rank: rank_quantidade,
       cumulative_value_share: cumulative_share_valor, cumulative_transaction_share: cumulative_share_quantidade
FROM (${shares_of_sides})
