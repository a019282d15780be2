-- The rows of a relation named raw, cleaned whatever their period. Further columns follow the fourteen clean ones.
SELECT anomes, pag_pfpj, rec_pfpj, labels[1] AS pag_regiao, labels[2] AS rec_regiao, pag_idade, rec_idade,
       ages[1] AS pag_age_group, ages[2] AS rec_age_group,
       labels[3] AS formainiciacao, labels[4] AS natureza, labels[5] AS finalidade, valor, quantidade,
       COLUMNS('^(source_table|copies|file_name|line_no|revision_id|published_at|received_at|change_kind)$')
FROM (
    SELECT * REPLACE (
               anomes::VARCHAR AS anomes, trim(pag_idade, ' ') AS pag_idade, trim(rec_idade, ' ') AS rec_idade,
               ${money} AS valor
           ),
           [CASE WHEN label IS NULL OR label IN ('', 'NÃO INFORMADO', 'NAO INFORMADO') THEN 'NOT INFORMED'
                 WHEN label IN ('NÃO DISPONÍVEL', 'NAO DISPONIVEL') THEN 'NOT AVAILABLE'
                 WHEN label IN ('NÃO SE APLICA', 'NAO SE APLICA') THEN 'NOT APPLICABLE'
                 ELSE label END
            FOR label IN [upper(trim(spelling, ' '))
                          FOR spelling IN [pag_regiao, rec_regiao, formainiciacao, natureza, finalidade]]] AS labels,
           [CASE WHEN wording LIKE '%até 19%' THEN '<20'
                 WHEN wording LIKE '%20 e 29%' THEN '20–29'
                 WHEN wording LIKE '%30 e 39%' THEN '30–39'
                 WHEN wording LIKE '%40 e 49%' THEN '40–49'
                 WHEN wording LIKE '%50 e 59%' THEN '50–59'
                 WHEN trim(wording, ' ') LIKE '60%' THEN '60+'
                 ELSE 'Not informed' END
            FOR wording IN [pag_idade, rec_idade]] AS ages
    FROM raw
)
