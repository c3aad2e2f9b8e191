SELECT DISTINCT ON (customer_id)
       customer_id, ${functions/age} AS age, gender, location, account_balance,
       transaction_date AS last_transaction_date
FROM staged_transactions
WHERE customer_id IS NOT NULL
${maintenance/newest_first}
