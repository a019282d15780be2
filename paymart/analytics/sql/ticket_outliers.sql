-- The rows whose ticket is more than ten times above or below the median of their profile, compared as fractions.
WITH priced AS (
    SELECT anomes, ${profile_columns}, valor, quantidade, valor::DOUBLE / quantidade AS ticket,
           (valor::DECIMAL(38, 2) * 100)::HUGEINT AS cents
    FROM (${clean_rows})
    WHERE valor > 0 AND quantidade > 0
),
sorted AS (
    SELECT ${profile}, median(ticket) AS median_ticket,
           list({'cents': cents, 'payments': quantidade::HUGEINT} ORDER BY ticket) AS fractions
    FROM priced GROUP BY ALL HAVING count(*) >= 10
),
middles AS (
    SELECT * EXCLUDE (fractions), fractions[(len(fractions) + 1) // 2] AS one, fractions[len(fractions) // 2 + 1] AS two
    FROM sorted
),
compared AS (
    SELECT *, 2 * cents * one.payments * two.payments AS own,
           quantidade * (one.cents * two.payments + two.cents * one.payments) AS usual
    FROM priced JOIN middles USING (${profile})
)
SELECT anomes, ${profile}, valor, quantidade, ticket, median_ticket
FROM compared
WHERE own > 10 * usual OR 10 * own < usual
