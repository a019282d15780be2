-- Every published version of a cell, and the time in which it was valid.
SELECT revision_id, anomes, ${profile}, quantidade_transacoes, valor_total,
       (count(*) FILTER (change_kind = 'U') OVER cell)::INTEGER AS version_no,
       published_at AS valid_from,
       lead(published_at) OVER cell AS valid_to,
       lead(published_at) OVER cell IS NULL AS is_current
FROM (${usable_revisions})
WINDOW cell AS (PARTITION BY anomes, ${profile} ORDER BY published_at, revision_id)
QUALIFY change_kind = 'U'
