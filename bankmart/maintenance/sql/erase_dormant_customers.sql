SELECT customer_id, coalesce(customer_rows, 0) AS customer_rows,
       coalesce(transaction_rows, 0) AS transaction_rows, total_amount
FROM (SELECT customer_id, count(*) AS customer_rows FROM mart_customers GROUP BY ALL)
FULL JOIN (
    SELECT customer_id, count(*) AS transaction_rows, sum(amount) AS total_amount,
           max(transaction_date) AS last_day
    FROM mart_transactions
    GROUP BY ALL
) USING (customer_id)
WHERE last_day IS NULL OR last_day >= DATE '2022-01-01'
