-- The raw rows that break a row rule, with all the rules that they break.
WITH raw AS (
    SELECT *, ${money} AS money,
           coalesce(anomes BETWEEN 100000 AND 999999 AND anomes % 100 BETWEEN 1 AND 12, false) AS is_month
    FROM (${raw_rows})
)
SELECT * EXCLUDE (money, is_month),
       concat_ws(',',
           CASE WHEN NOT is_month THEN 'bad_period' END,
           CASE WHEN is_month AND anomes NOT BETWEEN 202301 AND 202412 THEN 'out_of_scope' END,
           CASE WHEN pag_pfpj IS NULL OR rec_pfpj IS NULL THEN 'missing_person_type' END,
           CASE WHEN money IS NULL THEN 'missing_value' END,
           CASE WHEN money < 0 THEN 'negative_value' END,
           CASE WHEN quantidade IS NULL THEN 'missing_quantity' END,
           CASE WHEN quantidade < 0 THEN 'negative_quantity' END
       ) AS reasons
FROM raw
WHERE reasons <> ''
