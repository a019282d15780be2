-- Each month's figures from the revisions received before its closing date.
WITH dated AS (
    SELECT *, (try_strptime(anomes, '%Y%m') + INTERVAL 3 MONTH)::DATE AS closing_date,
           received_at >= closing_date AS late
    FROM (${usable_revisions})
    WHERE regexp_full_match(anomes, '[0-9]{4}(0[1-9]|1[0-2])')
),
marked AS (
    SELECT *, NOT late AND change_kind = 'U' AND row_number() OVER newest_first = 1 AS live
    FROM dated
    WINDOW newest_first AS (PARTITION BY anomes, ${profile}, late ORDER BY published_at DESC, revision_id DESC)
)
SELECT anomes, closing_date,
       count(*) FILTER (NOT late) AS on_time_revisions,
       count(*) FILTER (late) AS late_revisions,
       count(*) FILTER (live) AS live_cells,
       (sum(quantidade_transacoes) FILTER (live))::BIGINT AS total_transactions,
       (sum(valor_total) FILTER (live))::DECIMAL(28, 2) AS total_value_brl
FROM marked
GROUP BY ALL
