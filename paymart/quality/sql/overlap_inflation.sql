-- Totals per period with and without the rows that both extracts hold.
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY entry) AS copy_no FROM (${raw_rows}) entry),
raw AS (SELECT * EXCLUDE (source_table), count(*) AS copies FROM numbered GROUP BY ALL)
SELECT anomes,
       sum(quantidade * copies)::BIGINT AS loaded_transactions, sum(valor * copies)::DECIMAL(28, 2) AS loaded_value,
       sum(quantidade)::BIGINT AS once_transactions, sum(valor)::DECIMAL(28, 2) AS once_value,
       if(once_value = 0, 0, (loaded_value - once_value)::DOUBLE / once_value) AS value_inflation
FROM (${cleaned})
GROUP BY anomes
