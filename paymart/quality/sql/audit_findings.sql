-- The number of failures of every check of the audit.
WITH clean AS (${clean_rows}),
checks AS (
    SELECT 'period_scope' AS check_name, 'anomes' AS subject,
           count(*) FILTER (anomes NOT BETWEEN '202301' AND '202412') AS failures
    FROM clean
    UNION ALL
    SELECT 'period_format', 'anomes', count(*) FILTER (NOT regexp_full_match(anomes, '[0-9]{6}')) FROM clean
    UNION ALL
    SELECT 'clean_null', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (pag_idade, rec_idade))) FROM clean) ON *)
    UNION ALL
    SELECT 'clean_negative', *
    FROM (UNPIVOT (SELECT count(nullif(COLUMNS(['valor', 'quantidade']) < 0, false)) FROM clean) ON *)
    UNION ALL
    SELECT 'fact_null', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM mart_fact) ON *)
    UNION ALL
    SELECT 'fact_negative', *
    FROM (UNPIVOT (SELECT count(nullif(COLUMNS('^(quantidade|valor)_') < 0, false)) FROM mart_fact) ON *)
    UNION ALL
    SELECT 'orphan', column_name, count(fk_column)
    FROM (DESCRIBE mart_fact) LEFT JOIN (${orphan_ids}) ON column_name = fk_column
    WHERE starts_with(column_name, 'id_')
    GROUP BY ALL
    UNION ALL
    SELECT 'duplicate_id', dimension, count(*) FILTER (row_count > 1)
    FROM (
        VALUES ('mart_time'), ('mart_user'), ('mart_region'), ('mart_nature'), ('mart_purpose'), ('mart_channel')
    ) dimensions(dimension)
    LEFT JOIN (${dimension_ids}) USING (dimension)
    GROUP BY ALL
    UNION ALL
    SELECT 'age_null', 'mart_user', count(*) - count(faixa_etaria) FROM mart_user
    UNION ALL
    SELECT 'age_domain', 'mart_user', count(*) FROM (${age_group_usage}) WHERE NOT allowed
    UNION ALL
    SELECT 'share_sum', 'mart_fact', count(*) FROM (${share_sums}) WHERE NOT share_valor_ok OR NOT share_quantidade_ok
)
SELECT *, failures = 0 AS passed FROM checks
