SELECT time_of_day, age_group, count(*) AS transaction_count, avg(amount) AS avg_amount
FROM (${reports/with_customers})
GROUP BY ALL
