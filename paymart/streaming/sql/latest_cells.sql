-- The cells whose last revision is a correction, with its figures.
SELECT * EXCLUDE (received_at, change_kind) FROM (${last_revisions}) WHERE change_kind = 'U'
