-- Whether the regional shares add up to 1 in each month and role.
SELECT anomes, papel, sum(share_valor) AS sum_share_valor, sum(share_quantidade) AS sum_share_quantidade,
       valor_total_nacional, quantidade_transacoes_nacional, count(regiao) AS distinct_regions,
       (abs(sum_share_valor - 1) <= 1e-6 OR valor_total_nacional = 0) IS TRUE AS share_valor_ok,
       (abs(sum_share_quantidade - 1) <= 1e-6 OR quantidade_transacoes_nacional = 0) IS TRUE AS share_quantidade_ok
FROM (${concentration_view})
GROUP BY anomes, papel, valor_total_nacional, quantidade_transacoes_nacional
