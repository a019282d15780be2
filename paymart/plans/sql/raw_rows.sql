-- The rows of both extracts, with the table that each comes from.
SELECT 'extract_2023' AS source_table, anomes, pag_pfpj, rec_pfpj, pag_regiao, rec_regiao, pag_idade, rec_idade,
       formainiciacao, natureza, finalidade, valor, quantidade::BIGINT AS quantidade
FROM extract_2023
UNION ALL BY NAME
SELECT 'extract_2024' AS source_table, * FROM extract_2024
