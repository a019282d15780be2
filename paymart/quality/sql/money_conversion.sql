-- What becomes of the money texts in scope.
SELECT count(*) AS row_count,
       count(*) - count(money) AS valor_null_after_cast,
       count(*) - count(valor) AS source_nulls,
       count(valor) - count(money) AS failed_parses,
       count(money) FILTER (regexp_full_match(regexp_replace(valor, '[ \t\n\v\f\r]', '', 'g'), '[^,]*\.[0-9]{1,2}'))
           AS suspect_decimal_dot,
       min(money) AS valor_min,
       max(money) AS valor_max
FROM (SELECT valor, ${money} AS money FROM (${raw_rows}) WHERE anomes::VARCHAR BETWEEN '202301' AND '202412')
