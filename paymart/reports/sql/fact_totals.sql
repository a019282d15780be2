-- The two totals of fact rows, as a select list.
sum(quantidade_transacoes)::BIGINT AS total_transactions, sum(valor_total)::DECIMAL(28, 2) AS total_value_brl
