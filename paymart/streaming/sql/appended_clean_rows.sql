-- The clean rows of the 2024 extract.
SELECT * EXCLUDE (source_table) FROM (${clean_rows_by_source}) WHERE source_table = 'extract_2024'
