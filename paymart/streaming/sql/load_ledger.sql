-- What each delivered file contributes to the raw table and to the rejected lines.
SELECT file_name, count(*) AS line_count,
       count(loaded.extract_year) AS loaded_rows,
       count(reason) AS rejected_lines,
       sum(quantidade)::BIGINT AS total_transactions
FROM landing_lines
LEFT JOIN (${loaded_lines}) loaded USING (file_name, line_no)
LEFT JOIN (${rejected_lines}) USING (file_name, line_no)
GROUP BY file_name
