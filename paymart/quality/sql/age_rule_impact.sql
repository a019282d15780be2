-- Activity by role and by age group, under the current and the corrected rules.
WITH clean AS (${clean_rows}),
sides AS (
    SELECT 'Payer' AS role, pag_age_group AS current_group, pag_idade AS wording, quantidade, valor FROM clean
    UNION ALL
    SELECT 'Receiver', rec_age_group, rec_idade, quantidade, valor FROM clean
)
SELECT role, current_group,
       if(current_group = 'Not informed' AND wording LIKE '%mais de 60%', '60+', current_group) AS corrected_group,
       count(*) AS row_count, ${clean_totals}
FROM sides
GROUP BY ALL
