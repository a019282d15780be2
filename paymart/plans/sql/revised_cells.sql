-- The cells of the star once the revision feed has been applied.
WITH revised AS (${last_revisions})
SELECT *, NULL::BIGINT AS revision_id FROM (${star_cells}) ANTI JOIN revised USING (anomes, ${profile})
UNION ALL
SELECT * EXCLUDE (published_at, received_at, change_kind) FROM revised WHERE change_kind = 'U'
