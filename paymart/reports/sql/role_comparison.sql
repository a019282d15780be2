-- The transactions of people in their thirties in December 2024, by region and role.
SELECT region, role, sum(quantidade_transacoes)::BIGINT AS total_transactions
FROM (${facts_by_role})
WHERE anomes = '202412' AND age_group = '30–39'
GROUP BY ALL
ORDER BY region NULLS LAST, role
