FROM staged_transactions
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND transaction_date IS NOT NULL
