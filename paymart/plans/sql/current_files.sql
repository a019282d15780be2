-- The lines of all uploaded files, and of the delivered files that no upload is named after.
FROM main.upload_lines
UNION ALL BY NAME
FROM main.landing_lines ANTI JOIN main.upload_lines USING (file_name)
