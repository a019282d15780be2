-- The rows of each period in the clean table and in the fact, and the fact's totals.
SELECT anomes, any_value(clean_rows) AS clean_rows, count(*) AS fact_rows, ${fact_totals}
FROM (${star_cells})
JOIN (SELECT anomes, count(*) AS clean_rows FROM (${clean_rows}) GROUP BY anomes) USING (anomes)
GROUP BY anomes
