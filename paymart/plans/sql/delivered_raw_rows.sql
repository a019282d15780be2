-- The rows of the raw tables that the deliveries are loaded into.
SELECT * EXCLUDE (file_name, line_no) FROM (${loaded_lines})
