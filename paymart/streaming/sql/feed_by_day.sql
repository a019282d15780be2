-- The revision feed's volume and faults per publication day.
SELECT published_at::DATE AS published_day,
       count(*) AS deliveries,
       count(DISTINCT revision_id) AS revisions,
       count(DISTINCT revision_id) FILTER (received_at > published_at + INTERVAL 1 HOUR) AS late_revisions,
       count(DISTINCT revision_id) FILTER (change_kind = 'D') AS withdrawals,
       count(DISTINCT revision_id) FILTER (change_kind IS NULL OR change_kind NOT IN ('U', 'D')) AS unknown_kinds,
       count(DISTINCT revision_id) FILTER (change_kind = 'U' AND ${money} IS NULL) AS unusable_values
FROM revision_feed
WHERE published_at IS NOT NULL
GROUP BY ALL
