-- The two totals of clean rows, as a select list.
sum(quantidade)::BIGINT AS total_transactions, sum(valor)::DECIMAL(28, 2) AS total_value_brl
