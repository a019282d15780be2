-- The runs of months in which a profile is absent between two in which it is present.
WITH present AS (
    SELECT DISTINCT ${profile_columns}, try_strptime(anomes, '%Y%m') AS seen
    FROM (${clean_rows})
    WHERE regexp_full_match(anomes, '[0-9]{4}(0[1-9]|1[0-2])')
),
steps AS (SELECT *, lead(seen) OVER (PARTITION BY ${profile} ORDER BY seen) AS seen_again FROM present)
SELECT ${profile},
       strftime(seen + INTERVAL 1 MONTH, '%Y%m') AS gap_start,
       strftime(seen_again - INTERVAL 1 MONTH, '%Y%m') AS gap_end,
       (date_diff('month', seen, seen_again) - 1)::INTEGER AS missing_months
FROM steps
WHERE missing_months > 0
