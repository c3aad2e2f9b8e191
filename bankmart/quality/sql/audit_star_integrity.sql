SELECT 'repeated_customer_id' AS check_name, count(*) - count(DISTINCT customer_id) AS violations,
       count(*) AS rows_checked
FROM mart_customers
UNION ALL
SELECT 'customer_without_transactions',
       count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM mart_transactions)), count(*)
FROM mart_customers
UNION ALL
SELECT 'bad_age', count(*) FILTER ((age BETWEEN 18 AND 100) IS NOT TRUE), count(*)
FROM mart_customers
UNION ALL
SELECT 'bad_gender', count(*) FILTER ((gender IN ('M', 'F')) IS NOT TRUE), count(*)
FROM mart_customers
UNION ALL
SELECT 'repeated_transaction_id', count(*) - count(DISTINCT transaction_id), count(*)
FROM mart_transactions
UNION ALL
SELECT 'unknown_customer',
       count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM mart_customers)), count(*)
FROM mart_transactions
UNION ALL
SELECT 'unknown_date',
       count(*) FILTER (transaction_date NOT IN (SELECT date FROM mart_dates)), count(*)
FROM mart_transactions
UNION ALL
SELECT 'bad_time', count(*) - count(${functions/hour_of_day}), count(*) FROM mart_transactions
UNION ALL
SELECT 'null_amount', count(*) - count(amount), count(*) FROM mart_transactions
UNION ALL
SELECT 'date_without_transactions',
       count(*) FILTER (date NOT IN (SELECT transaction_date FROM mart_transactions)), count(*)
FROM mart_dates
