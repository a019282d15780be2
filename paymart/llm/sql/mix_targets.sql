-- Each document's size with its source's size and target: sources that exceed their cap are fixed there, and the
-- others share the rest, until none exceeds it.
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1]::DOUBLE AS weight,
        1.5 * (sum(sum(size)) OVER ())::DOUBLE AS budget
    FROM sized GROUP BY source
), shares(step, source, source_size, weight, budget, target) AS (
    SELECT 0, source, source_size, weight, budget, budget * weight / sum(weight) OVER () FROM sources
    UNION ALL
    SELECT step + 1, source, source_size, weight, budget,
        CASE WHEN target >= 2 * source_size THEN 2 * source_size
        ELSE (budget - coalesce(sum(2 * source_size) FILTER (target >= 2 * source_size) OVER (), 0))
            * weight / sum(weight) FILTER (target < 2 * source_size) OVER () END
    FROM shares QUALIFY bool_or(target > 2 * source_size) OVER ()
)
SELECT doc_id, size, source_size, target
FROM sized JOIN shares ON sized.source IS NOT DISTINCT FROM shares.source
WHERE step = (SELECT max(step) FROM shares)
