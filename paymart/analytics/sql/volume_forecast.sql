-- A straight line through the logarithms of each series' monthly transactions, continued into 2025.
WITH points AS (
    SELECT pag_regiao, pag_age_group, date_diff('month', TIMESTAMP '2023-01-01', try_strptime(anomes, '%Y%m')) AS t,
           sum(quantidade) AS transactions
    FROM (${clean_rows})
    WHERE regexp_full_match(anomes, '[0-9]{4}(0[1-9]|1[0-2])')
    GROUP BY ALL
    HAVING sum(quantidade) > 0
),
lines AS (
    SELECT pag_regiao, pag_age_group, count(*)::INTEGER AS months_used,
           regr_intercept(ln(transactions), t) AS a, regr_slope(ln(transactions), t) AS b
    FROM points
    GROUP BY ALL
    HAVING count(*) >= 12
)
SELECT pag_regiao, pag_age_group, (202501 + ahead)::VARCHAR AS anomes, months_used, exp(b) AS growth_factor,
       exp(a + b * (24 + ahead)) AS forecast_transactions
FROM (SELECT *, unnest([0, 1, 2]) AS ahead FROM lines)
