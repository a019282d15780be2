-- Each distinct raw row in scope, cleaned, with its number of copies.
WITH raw AS (SELECT * EXCLUDE (source_table), count(*) AS copies FROM (${raw_rows}) GROUP BY ALL)
${cleaned}
