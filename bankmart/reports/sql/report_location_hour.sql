SELECT location, hour_of_day, count(*) AS transaction_count, avg(amount) AS avg_amount,
       sum(amount) AS total_amount
FROM (${reports/with_customers})
GROUP BY ALL
ORDER BY location NULLS FIRST, hour_of_day NULLS FIRST
