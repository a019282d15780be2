-- Each region's monthly totals and national shares, from the clean rows.
WITH clean AS (${clean_rows}),
sides AS (
    SELECT anomes, 'Pagador' AS papel, pag_regiao AS regiao, valor, quantidade FROM clean
    UNION ALL
    SELECT anomes, 'Recebedor', rec_regiao, valor, quantidade FROM clean
)
SELECT anomes, papel, regiao, quantidade_transacoes_regiao AS total_transactions,
       valor_total_regiao AS total_value_brl, share_quantidade AS transaction_share, share_valor AS value_share
FROM (${shares_of_sides})
