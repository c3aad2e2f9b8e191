SELECT year, quarter, gender, count(*) AS transaction_count, avg(amount) AS avg_transaction_value,
       sum(amount) AS total_amount, max(amount) AS highest_transaction,
       min(amount) AS lowest_transaction
FROM (${maintenance/merge_transactions}) transactions
JOIN (${maintenance/refreshed_customers}) customers USING (customer_id)
JOIN (FROM mart_dates UNION ${maintenance/build_time_table}) dates ON date = transaction_date
GROUP BY ALL
ORDER BY year, quarter, gender NULLS FIRST
