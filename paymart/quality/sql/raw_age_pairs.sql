-- The raw pairs of payer and receiver age in each extract.
SELECT source_table, pag_idade, rec_idade, count(*) AS row_count FROM (${raw_rows}) GROUP BY ALL
