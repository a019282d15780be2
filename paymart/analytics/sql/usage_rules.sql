-- Association rules between the five items of a basket. A bit mask says which items a set contains.
WITH baskets AS (
    SELECT ['finalidade=' || finalidade, 'formainiciacao=' || formainiciacao, 'natureza=' || natureza,
            'pag_age_group=' || pag_age_group, 'pag_regiao=' || pag_regiao] AS basket,
           sum(quantidade) AS weight
    FROM (${clean_rows})
    GROUP BY ALL
    HAVING sum(quantidade) > 0
),
item_sets AS (
    SELECT [basket[place] FOR place IN range(1, 6) IF (mask >> (place - 1)) & 1 = 1] AS items,
           sum(weight) AS weight, any_value(total) AS total
    FROM (SELECT *, unnest(range(1, 32)) AS mask FROM (SELECT *, sum(weight) OVER () AS total FROM baskets))
    GROUP BY 1
),
candidates AS (SELECT *, unnest(items) AS consequent FROM item_sets WHERE 100 * weight >= total)
SELECT array_to_string(given.items, ' & ') AS antecedent, consequent, whole.weight::BIGINT AS transactions,
       whole.weight / whole.total AS support,
       whole.weight / given.weight AS confidence,
       confidence / (implied.weight / whole.total) AS lift
FROM (SELECT *, [item FOR item IN items IF item <> consequent] AS others FROM candidates) whole
JOIN item_sets given ON given.items = whole.others
JOIN item_sets implied ON implied.items = [consequent]
WHERE 2 * whole.weight >= given.weight
