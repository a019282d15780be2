-- The fact ids without a dimension member.
SELECT fk_column, dimension, member_id AS orphan_id, count(*) AS fact_rows, ${fact_totals}
FROM (${fact_ids}) ANTI JOIN (${dimension_ids}) USING (dimension, member_id)
GROUP BY ALL
