-- Each payer region's monthly transactions against its earlier months.
WITH months AS (
    SELECT anomes, regiao, try_strptime(anomes, '%Y%m') AS start, sum(quantidade_transacoes)::BIGINT AS total
    FROM (${facts_in_scope}) JOIN mart_region ON id_regiao_pagador = id_regiao
    WHERE regexp_full_match(anomes, '[0-9]{4}(0[1-9]|1[0-2])')
    GROUP BY ALL
)
SELECT this.anomes, this.regiao AS payer_region, this.total AS total_transactions,
       this.total / nullif(sum(past.total) FILTER (past.start = this.start - INTERVAL 1 MONTH), 0) - 1 AS month_growth,
       this.total / nullif(sum(past.total) FILTER (past.start = this.start - INTERVAL 1 YEAR), 0) - 1 AS year_growth,
       (sum(past.total) FILTER (past.start >= this.start - INTERVAL 2 MONTH))::BIGINT AS trailing_3_months,
       (sum(past.total) FILTER (year(past.start) = year(this.start)))::BIGINT AS year_to_date
FROM months this
JOIN months past ON past.regiao IS NOT DISTINCT FROM this.regiao AND past.start <= this.start
GROUP BY this.anomes, this.regiao, this.total
