SELECT year, quarter, gender, count(*) AS transaction_count, avg(amount) AS avg_transaction_value,
       sum(amount) AS total_amount, max(amount) AS highest_transaction,
       min(amount) AS lowest_transaction
FROM (${reports/with_customers_and_dates})
GROUP BY ALL
ORDER BY year, quarter, gender NULLS FIRST
