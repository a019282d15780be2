-- Every line once the rejected ones have taken their latest finished repair and all have been judged again.
WITH delivered AS (${current_files}),
rejected AS (WITH landing_lines AS (FROM delivered) SELECT file_name, line_no, true AS held FROM (${rejected_lines})),
repairs AS (
    SELECT file_name, line_no, max(repair_id) AS repair_id, arg_max(repaired_text, repair_id) AS repaired_text
    FROM line_repairs SEMI JOIN rejected USING (file_name, line_no)
    WHERE repaired_text IS NOT NULL GROUP BY ALL
),
landing_lines AS (
    SELECT file_name, extract_year, line_no, coalesce(repaired_text, line_text) AS line_text
    FROM delivered LEFT JOIN repairs USING (file_name, line_no)
)
SELECT judged.extract_year, file_name, line_no,
       CASE WHEN reason IS NOT NULL THEN 'quarantined' WHEN held THEN 'reloaded' ELSE 'loaded' END AS status,
       repair_id, reason, loaded.* EXCLUDE (file_name, line_no, extract_year)
FROM (${classified_lines}) judged
LEFT JOIN rejected USING (file_name, line_no)
LEFT JOIN repairs USING (file_name, line_no)
LEFT JOIN (${loaded_lines}) loaded USING (file_name, line_no)
