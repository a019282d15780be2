-- The audit of the star that the revision feed leaves, and the cells by which it differs from the clean table.
WITH revised AS MATERIALIZED (${revised_cells}),
mart_fact AS (
    SELECT (hash(anomes) >> 1)::BIGINT AS id_tempo,
           (hash(payer_person_type || '/' || payer_age_group) >> 1)::BIGINT AS id_usuario_pagador,
           (hash(receiver_person_type || '/' || receiver_age_group) >> 1)::BIGINT AS id_usuario_recebedor,
           (hash('Pagador' || payer_region) >> 1)::BIGINT AS id_regiao_pagador,
           (hash('Recebedor' || receiver_region) >> 1)::BIGINT AS id_regiao_recebedor,
           (hash(nature) >> 1)::BIGINT AS id_natureza, (hash(purpose) >> 1)::BIGINT AS id_finalidade,
           (hash(channel) >> 1)::BIGINT AS id_forma_iniciacao, quantidade_transacoes, valor_total
    FROM revised
),
mart_time AS (SELECT DISTINCT (hash(anomes) >> 1)::BIGINT AS id_tempo, anomes FROM revised),
mart_user AS (
    SELECT (hash(tipo_pessoa || '/' || faixa_etaria) >> 1)::BIGINT AS id_usuario, *
    FROM (SELECT payer_person_type AS tipo_pessoa, payer_age_group AS faixa_etaria FROM revised
          UNION SELECT receiver_person_type, receiver_age_group FROM revised)
),
mart_region AS (
    SELECT (hash(papel || regiao) >> 1)::BIGINT AS id_regiao, *
    FROM (SELECT 'Pagador' AS papel, payer_region AS regiao FROM revised
          UNION SELECT 'Recebedor', receiver_region FROM revised)
),
mart_nature AS (SELECT DISTINCT id_natureza FROM mart_fact),
mart_purpose AS (SELECT DISTINCT id_finalidade FROM mart_fact),
mart_channel AS (SELECT DISTINCT id_forma_iniciacao FROM mart_fact),
drift AS (
    SELECT anomes AS subject, count(*) - count(stored.present) AS cell_missing,
           count(*) - count(built.present) AS cell_extra,
           count(*) FILTER (built.present AND stored.present AND (
               built.valor_total IS DISTINCT FROM stored.valor_total
               OR built.quantidade_transacoes IS DISTINCT FROM stored.quantidade_transacoes
           )) AS cell_differs
    FROM (SELECT *, true AS present FROM (${star_cells})) built
    FULL JOIN (SELECT *, true AS present FROM revised) stored USING (anomes, ${profile})
    GROUP BY anomes
)
FROM (${audit_findings})
UNION ALL BY NAME
SELECT *, failures = 0 AS passed
FROM drift UNPIVOT (failures FOR check_name IN (cell_missing, cell_extra, cell_differs))
