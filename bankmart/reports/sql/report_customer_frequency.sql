SELECT gender, location, ${functions/frequency_category} AS frequency_category,
       count(*) AS customer_count, avg(total) AS avg_total_amount
FROM (
    SELECT customer_id, gender, location, count(transaction_id) AS n, sum(amount) AS total
    FROM mart_customers LEFT JOIN mart_transactions USING (customer_id)
    GROUP BY ALL
)
GROUP BY ALL
