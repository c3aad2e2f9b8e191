FROM raw_transactions WHERE customer_id = 'C7700123'
