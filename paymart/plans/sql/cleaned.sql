-- The in-scope rows of a relation named raw, cleaned.
SELECT * FROM (${standardised}) WHERE anomes BETWEEN '202301' AND '202412'
