WITH feed AS (${sources/read_csv_folder})
SELECT ${functions/age_group} AS age_group,
       count(DISTINCT transaction_id) AS total_transactions,
       avg(amount) AS avg_transaction_amount,
       sum(amount) AS total_amount,
       count(DISTINCT customer_id) AS unique_customers
FROM (${plans/conformed_rows})
GROUP BY ALL
ORDER BY total_amount DESC
