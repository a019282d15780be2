-- Totals per month.
SELECT anomes, ${fact_totals} FROM (${facts_in_scope}) GROUP BY anomes ORDER BY anomes
