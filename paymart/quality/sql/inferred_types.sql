-- The type that the values suggest for each column of each delivered file.
WITH lines AS (${split_lines}),
spread AS (
    SELECT file_name, line_no, len(fields) AS width, unnest(fields) AS field,
           generate_subscripts(fields, 1)::INTEGER AS column_position
    FROM lines
    WHERE line_text <> ''
),
evidence AS (
    SELECT * EXCLUDE (line_no), regexp_full_match(field, '[+-]?[0-9]+') AS is_whole,
           regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_number
    FROM spread
    WHERE line_no > 1 AND field <> ''
)
SELECT file_name, column_position, head.field AS column_name,
       CASE WHEN count(evidence.field) = 0 THEN 'string'
            WHEN bool_and(is_whole AND TRY_CAST(evidence.field AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(is_whole AND TRY_CAST(evidence.field AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(is_number) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(evidence.field) AS filled_fields
FROM spread head LEFT JOIN evidence USING (file_name, width, column_position)
WHERE line_no = 1
GROUP BY ALL
