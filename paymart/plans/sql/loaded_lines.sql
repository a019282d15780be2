-- The raw rows of the deliveries, with the place that each comes from.
SELECT file_name, line_no, extract_year, TRY_CAST(source[1] AS INTEGER) AS anomes,
       source[2] AS pag_pfpj, source[3] AS rec_pfpj, source[4] AS pag_regiao, source[5] AS rec_regiao,
       source[6] AS pag_idade, source[7] AS rec_idade, source[8] AS formainiciacao, source[9] AS natureza,
       source[10] AS finalidade, source[11] AS valor, TRY_CAST(source[12] AS BIGINT) AS quantidade
FROM (${classified_lines})
WHERE reason IS NULL
