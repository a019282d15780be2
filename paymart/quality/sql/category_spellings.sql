-- Each raw spelling of a category with its clean label.
WITH spelt AS (
    SELECT column_name, raw_value, upper(trim(raw_value, ' ')) AS label, count(*) AS row_count
    FROM (${raw_rows})
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (pag_regiao, rec_regiao, formainiciacao, natureza, finalidade))
    GROUP BY ALL
)
SELECT column_name, raw_value,
       CASE WHEN label IS NULL OR label IN ('', 'NÃO INFORMADO', 'NAO INFORMADO') THEN 'NOT INFORMED'
            WHEN label IN ('NÃO DISPONÍVEL', 'NAO DISPONIVEL') THEN 'NOT AVAILABLE'
            WHEN label IN ('NÃO SE APLICA', 'NAO SE APLICA') THEN 'NOT APPLICABLE'
            ELSE label END AS clean_value,
       row_count,
       count(*) OVER (PARTITION BY column_name, clean_value) AS spellings
FROM spelt
