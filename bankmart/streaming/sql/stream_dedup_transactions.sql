SELECT DISTINCT transaction_id, transaction_date, transaction_time, amount, customer_id
FROM staged_transactions
WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
