-- Cramér's V of four pairs of columns in each period, from their full contingency tables.
WITH clean AS (${clean_rows}),
entries(anomes, attribute_a, attribute_b, a, b, quantidade) AS (
    SELECT anomes, 'pag_age_group', 'rec_age_group', pag_age_group, rec_age_group, quantidade FROM clean
    UNION ALL SELECT anomes, 'pag_age_group', 'finalidade', pag_age_group, finalidade, quantidade FROM clean
    UNION ALL SELECT anomes, 'pag_regiao', 'finalidade', pag_regiao, finalidade, quantidade FROM clean
    UNION ALL SELECT anomes, 'pag_regiao', 'natureza', pag_regiao, natureza, quantidade FROM clean
),
kept AS (SELECT * EXCLUDE (quantidade), sum(quantidade) AS observed FROM entries GROUP BY ALL HAVING observed > 0),
places AS (
    SELECT *, (of_a * of_b)::DOUBLE / total AS expected
    FROM (SELECT anomes, attribute_a, attribute_b, a, sum(observed) AS of_a FROM kept GROUP BY ALL)
    NATURAL JOIN (SELECT anomes, attribute_a, attribute_b, b, sum(observed) AS of_b FROM kept GROUP BY ALL)
    NATURAL JOIN (SELECT anomes, attribute_a, attribute_b, sum(observed) AS total FROM kept GROUP BY ALL)
    NATURAL LEFT JOIN kept
)
SELECT anomes, attribute_a, attribute_b, total::BIGINT AS transactions,
       count(DISTINCT a) AS labels_a, count(DISTINCT b) AS labels_b,
       sqrt(sum((coalesce(observed, 0) - expected) ** 2 / expected)
            / (total * nullif(least(labels_a, labels_b) - 1, 0))) AS cramers_v
FROM places
GROUP BY anomes, attribute_a, attribute_b, total
