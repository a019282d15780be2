-- Each payer segment's value in 2023 and 2024, and the parts of its change.
WITH active AS (
    SELECT anomes[:4] AS ano, ${profile_columns}, sum(quantidade) AS payments, sum(valor) AS money
    FROM (${clean_rows})
    WHERE regexp_full_match(anomes, '[0-9]{4}(0[1-9]|1[0-2])') AND valor IS NOT NULL AND quantidade IS NOT NULL
    GROUP BY ALL HAVING payments > 0 AND money > 0
),
paired AS (
    SELECT payer_region, payer_age_group, a.payments AS q0, a.money AS v0, b.payments AS q1, b.money AS v1,
           q0 IS NOT NULL AND q1 IS NOT NULL AS continues
    FROM (FROM active WHERE ano = '2023') a FULL JOIN (FROM active WHERE ano = '2024') b USING (${profile})
),
summed AS (
    SELECT payer_region, payer_age_group,
           coalesce(sum(v0), 0)::DECIMAL(28, 2) AS value_2023, coalesce(sum(v1), 0)::DECIMAL(28, 2) AS value_2024,
           coalesce(sum(v0) FILTER (NOT continues), 0)::DECIMAL(28, 2) AS lost_value,
           coalesce(sum(v1) FILTER (NOT continues), 0)::DECIMAL(28, 2) AS new_value,
           sum(q1) FILTER (continues) / sum(q0) FILTER (continues) AS volume_factor,
           (sum(v1) FILTER (continues))::DOUBLE / sum(q1 * v0::DOUBLE / q0) AS ticket_factor
    FROM paired GROUP BY ALL
)
SELECT * EXCLUDE (ticket_factor),
       (value_2024 - new_value)::DOUBLE / (value_2023 - lost_value)::DOUBLE / volume_factor / ticket_factor AS mix_factor,
       ticket_factor
FROM summed
