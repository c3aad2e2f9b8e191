SELECT age_group, count(DISTINCT transaction_id) AS total_transactions,
       avg(amount) AS avg_transaction_amount, sum(amount) AS total_amount,
       count(DISTINCT customer_id) AS unique_customers
FROM (${reports/with_customers_and_dates})
GROUP BY ALL
ORDER BY total_amount DESC NULLS LAST
