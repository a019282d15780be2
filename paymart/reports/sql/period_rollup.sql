-- Subtotals over the time hierarchy, with and without the nature.
SELECT CASE grouping(ano, trimestre, anomes) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END
           AS time_level,
       ano, trimestre, anomes, grouping(natureza) = 1 AS all_natures, natureza AS nature, ${fact_totals}
FROM (${facts_in_scope}) JOIN mart_nature USING (id_natureza)
GROUP BY ROLLUP (ano, trimestre, anomes), ROLLUP (natureza)
HAVING count(*) > 0
