-- Profiles with a positive value, ranked, with their running share.
WITH totals AS (
    SELECT ${profile_columns}, sum(valor)::DECIMAL(28, 2) AS total_value_brl
    FROM (${clean_rows})
    GROUP BY ALL
    HAVING sum(valor) > 0
)
SELECT *,
       dense_rank() OVER (ORDER BY total_value_brl DESC) AS value_rank,
       total_value_brl::DOUBLE / sum(total_value_brl) OVER () AS value_share,
       (sum(total_value_brl) OVER (ORDER BY total_value_brl DESC, ${profile}))::DOUBLE / sum(total_value_brl) OVER ()
           AS cumulative_share
FROM totals
