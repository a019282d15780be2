-- Each payer region's four leading natures by value in December 2024.
SELECT regiao AS payer_region, natureza AS nature, sum(valor_total)::DECIMAL(28, 2) AS total_value_brl
FROM (${facts_in_scope}) JOIN mart_region ON id_regiao_pagador = id_regiao JOIN mart_nature USING (id_natureza)
WHERE anomes = '202412'
GROUP BY regiao, natureza
QUALIFY dense_rank() OVER (PARTITION BY regiao ORDER BY sum(valor_total) DESC NULLS LAST) <= 4
ORDER BY payer_region NULLS LAST, total_value_brl DESC NULLS LAST, nature NULLS LAST
