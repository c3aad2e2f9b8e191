SELECT year(transaction_date) AS year, quarter(transaction_date) AS quarter, c.gender,
       count(*) AS transaction_count, avg(amount) AS avg_transaction_value,
       sum(amount) AS total_amount, max(amount) AS highest_transaction,
       min(amount) AS lowest_transaction
FROM staged_transactions JOIN mart_customers c USING (customer_id)
WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
