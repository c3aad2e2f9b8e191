WITH spellings AS (
    SELECT location, count(*) AS n, sum(amount) AS total
    FROM (${reports/with_customers})
    GROUP BY location
)
SELECT first(location ORDER BY n DESC, location) AS location, count(location) AS spellings,
       sum(n)::BIGINT AS transaction_count, sum(total) AS total_amount
FROM spellings
GROUP BY lower(strip_accents(location))
