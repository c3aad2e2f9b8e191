SELECT * RENAME (n AS transaction_count), ${functions/frequency_category} AS frequency_category
FROM (
    SELECT customer_id, count(transaction_id) AS n, count(DISTINCT transaction_date) AS active_days,
           min(transaction_date) AS first_transaction_date,
           max(transaction_date) AS last_transaction_date,
           sum(amount) AS total_amount, avg(amount) AS avg_amount,
           min(amount) AS lowest_transaction, max(amount) AS highest_transaction
    FROM (SELECT DISTINCT customer_id FROM mart_customers)
    LEFT JOIN mart_transactions USING (customer_id)
    GROUP BY customer_id
)
