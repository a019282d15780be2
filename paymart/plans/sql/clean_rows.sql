-- The clean table.
SELECT * EXCLUDE (source_table) FROM (${clean_rows_by_source})
