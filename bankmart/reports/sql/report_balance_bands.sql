SELECT ${functions/balance_category} AS balance_category, count(*) AS customer_count,
       avg(n) AS avg_transactions_per_customer, avg(mean) AS avg_transaction_value,
       sum(total) AS total_amount_spent
FROM (
    SELECT customer_id, account_balance, count(transaction_id) AS n, avg(amount) AS mean,
           sum(amount) AS total
    FROM mart_customers LEFT JOIN mart_transactions USING (customer_id)
    GROUP BY ALL
)
GROUP BY ALL
