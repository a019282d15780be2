-- Totals per initiation channel.
SELECT forma_iniciacao AS channel, ${fact_totals}
FROM (${facts_in_scope}) JOIN mart_channel USING (id_forma_iniciacao)
GROUP BY ALL
