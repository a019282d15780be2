-- The labels of revisions in scope that the stored dimensions lack.
WITH raw AS (SELECT DISTINCT * FROM revision_feed),
carried AS (
    UNPIVOT (SELECT received_at, natureza AS nature, finalidade AS purpose, formainiciacao AS channel FROM (${cleaned}))
    ON nature, purpose, channel INTO NAME dimension VALUE label
),
known AS (
    SELECT 'nature' AS dimension, natureza AS label FROM mart_nature
    UNION ALL SELECT 'purpose', finalidade FROM mart_purpose
    UNION ALL SELECT 'channel', forma_iniciacao FROM mart_channel
)
SELECT dimension, label, count(*) AS revisions, min(received_at) AS first_received, max(received_at) AS last_received
FROM carried ANTI JOIN known USING (dimension, label)
GROUP BY ALL
