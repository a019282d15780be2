-- The ids of all dimensions, with their rows and how many of those differ.
SELECT 'mart_time' AS dimension, id_tempo AS member_id, count(*) AS row_count, count(DISTINCT d) AS variants
FROM mart_time d GROUP BY ALL
UNION ALL SELECT 'mart_user', id_usuario, count(*), count(DISTINCT d) FROM mart_user d GROUP BY ALL
UNION ALL SELECT 'mart_region', id_regiao, count(*), count(DISTINCT d) FROM mart_region d GROUP BY ALL
UNION ALL SELECT 'mart_nature', id_natureza, count(*), count(DISTINCT d) FROM mart_nature d GROUP BY ALL
UNION ALL SELECT 'mart_purpose', id_finalidade, count(*), count(DISTINCT d) FROM mart_purpose d GROUP BY ALL
UNION ALL SELECT 'mart_channel', id_forma_iniciacao, count(*), count(DISTINCT d) FROM mart_channel d GROUP BY ALL
