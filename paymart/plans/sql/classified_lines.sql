-- Non-empty lines other than good headers, with their source fields in order and the reason for rejection, if any.
WITH lines AS (${split_lines}),
headers AS (
    SELECT file_name, line_text AS header_text, [lower(field) FOR field IN fields] AS names,
           ['anomes', 'pag_pfpj', 'rec_pfpj', 'pag_regiao', 'rec_regiao', 'pag_idade', 'rec_idade',
            'formainiciacao', 'natureza', 'finalidade', 'valor', 'quantidade'] AS wanted
    FROM lines
    WHERE line_no = 1
),
good_headers AS (
    SELECT * FROM headers WHERE list_sort([name FOR name IN names IF list_contains(wanted, name)]) = list_sort(wanted)
),
picked AS (
    SELECT *, [nullif(fields[list_position(names, name)], '') FOR name IN wanted] AS source
    FROM lines LEFT JOIN good_headers USING (file_name)
    WHERE line_text <> '' AND (line_no <> 1 OR header_text IS NULL)
)
SELECT file_name, extract_year, line_no, line_text, source,
       CASE WHEN header_text IS NULL THEN 'bad_header'
            WHEN fields IS NULL OR len(fields) <> len(names) THEN 'malformed'
            WHEN line_text = header_text THEN 'repeated_header'
            WHEN source[1] IS NOT NULL
                 AND (NOT regexp_full_match(source[1], '[+-]?[0-9]+') OR TRY_CAST(source[1] AS INTEGER) IS NULL)
              OR source[12] IS NOT NULL
                 AND (NOT regexp_full_match(source[12], '[+-]?[0-9]+') OR TRY_CAST(source[12] AS BIGINT) IS NULL)
            THEN 'bad_number'
       END AS reason
FROM picked
