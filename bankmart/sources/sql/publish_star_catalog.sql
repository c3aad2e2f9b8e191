SELECT d.*, count(t.transaction_date) AS transaction_count,
       count(DISTINCT customer_id)
           FILTER (customer_id IN (SELECT customer_id FROM mart_customers)) AS known_customers
FROM mart_dates d LEFT JOIN mart_transactions t ON t.transaction_date = d.date
GROUP BY ALL
