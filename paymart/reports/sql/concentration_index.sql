-- Sums of squared shares, the gap between the two kinds of share, and the leading region.
SELECT anomes, papel, count(*) AS regions,
       sum(share_valor ** 2) AS value_index,
       sum(share_quantidade ** 2) AS transaction_index,
       sum(abs(share_valor - share_quantidade)) / 2 AS share_gap,
       first(regiao ORDER BY rank_valor, regiao NULLS LAST) AS leading_region
FROM (${concentration_view})
WHERE anomes BETWEEN '202301' AND '202412'
GROUP BY ALL
