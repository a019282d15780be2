-- Regional shares and ranks, computed straight from the delivered lines.
WITH raw AS (${loaded_lines}),
clean AS (${cleaned}),
sides AS (
    SELECT anomes, 'Pagador' AS papel, pag_regiao AS regiao, valor, quantidade FROM clean
    UNION ALL
    SELECT anomes, 'Recebedor', rec_regiao, valor, quantidade FROM clean
)
SELECT * FROM (${shares_of_sides})
