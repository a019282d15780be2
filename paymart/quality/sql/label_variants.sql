-- The clean labels that equal a commoner one but for accents and white space.
WITH labels AS (
    SELECT column_name, label, count(*) AS row_count,
           trim(regexp_replace(strip_accents(label), '[\s\v\pZ]+', ' ', 'g')) AS plain
    FROM (${clean_rows})
    UNPIVOT (label FOR column_name IN (pag_regiao, rec_regiao, formainiciacao, natureza, finalidade))
    GROUP BY column_name, label
)
SELECT column_name, label, row_count, first(label) OVER alike AS suggested_label
FROM labels
WINDOW alike AS (
    PARTITION BY column_name,
                 CASE plain WHEN '' THEN 'NOT INFORMED' WHEN 'NAO INFORMADO' THEN 'NOT INFORMED'
                            WHEN 'NAO DISPONIVEL' THEN 'NOT AVAILABLE' WHEN 'NAO SE APLICA' THEN 'NOT APPLICABLE'
                            ELSE plain END
    ORDER BY row_count DESC, label
)
QUALIFY label <> suggested_label
