-- What each region and age group pays and receives.
SELECT region, age_group,
       coalesce(sum(quantidade_transacoes) FILTER (role = 'Payer'), 0)::BIGINT AS paid_transactions,
       coalesce(sum(quantidade_transacoes) FILTER (role = 'Receiver'), 0)::BIGINT AS received_transactions,
       coalesce(sum(valor_total) FILTER (role = 'Payer'), 0)::DECIMAL(28, 2) AS paid_value,
       coalesce(sum(valor_total) FILTER (role = 'Receiver'), 0)::DECIMAL(28, 2) AS received_value,
       coalesce(sum(if(role = 'Payer', -valor_total, valor_total)), 0)::DECIMAL(28, 2) AS net_value
FROM (${facts_by_role})
GROUP BY ALL
