-- The dimension ids on several rows, and how often the fact uses them.
SELECT dimension AS table_name, member_id, row_count, variants, count(fk_column) AS fact_references
FROM (${dimension_ids}) LEFT JOIN (${fact_ids}) USING (dimension, member_id)
WHERE row_count > 1
GROUP BY ALL
