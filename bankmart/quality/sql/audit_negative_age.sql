SELECT arrival_id, transaction_id, customer_id, customer_dob, transaction_date,
       year(transaction_date) - year(customer_dob) AS age
FROM staged_transactions
WHERE age < 0
