-- The last revision of each cell.
SELECT *
FROM (${usable_revisions})
QUALIFY row_number() OVER (PARTITION BY anomes, ${profile} ORDER BY published_at DESC, revision_id DESC) = 1
