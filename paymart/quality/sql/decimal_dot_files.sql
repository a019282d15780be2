-- The files that mostly write money with a decimal dot, with their value under both readings.
SELECT file_name,
       count(*) FILTER (regexp_full_match(bare, '[^,]*\.[0-9]{1,2}')) AS dot_rows,
       count(*) FILTER (contains(valor, ',')) AS comma_rows,
       sum(${money})::DECIMAL(28, 2) AS value_as_loaded,
       sum(CASE WHEN regexp_full_match(bare, '[^.]*\.[^.,]*') THEN TRY_CAST(replace(bare, ',', '') AS DECIMAL(18, 2))
                ELSE ${money} END)::DECIMAL(28, 2) AS value_as_written
FROM (SELECT *, regexp_replace(valor, '[ \t\n\v\f\r]', '', 'g') AS bare FROM (${loaded_lines}))
GROUP BY file_name
HAVING dot_rows > comma_rows
