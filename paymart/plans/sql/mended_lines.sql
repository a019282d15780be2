-- The lines with one field too many in which valor and the next field are the halves of one number.
WITH lines AS (${split_lines}),
headers AS (
    SELECT file_name, len(fields) AS width, list_position([lower(field) FOR field IN fields], 'valor') AS place
    FROM lines
    WHERE line_no = 1
),
broken AS (
    SELECT *, regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1) AS parts
    FROM lines
    SEMI JOIN (FROM (${rejected_lines}) WHERE reason = 'malformed') USING (file_name, line_no)
    JOIN headers USING (file_name)
    WHERE len(fields) = width + 1
)
SELECT file_name, line_no,
       array_to_string(parts[:place - 1] || ['"' || parts[place], parts[place + 1] || '"'] || parts[place + 2:], ',')
           AS line_text,
       line_text AS delivered_text
FROM broken
WHERE regexp_full_match(parts[place], '[^"]*[0-9]') AND regexp_full_match(parts[place + 1], '[0-9]{1,3}\s*')
