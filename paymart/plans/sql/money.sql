-- The text in the column valor as a decimal.
TRY_CAST(replace(regexp_replace(valor, '[. \t\n\v\f\r]', '', 'g'), ',', '.') AS DECIMAL(18, 2))
