-- The files and lines behind each period's clean rows.
WITH raw AS (${loaded_lines})
SELECT anomes, file_name, count(*) AS row_count, min(line_no) AS first_line, max(line_no) AS last_line, ${clean_totals},
       if(sum(sum(valor)) OVER period = 0, 0, sum(valor)::DOUBLE / sum(sum(valor)) OVER period) AS value_share
FROM (${cleaned})
GROUP BY anomes, file_name
WINDOW period AS (PARTITION BY anomes)
