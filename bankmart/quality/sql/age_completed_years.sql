SELECT DISTINCT customer_id, customer_dob,
       2024 - year(customer_dob) - if('06-30' < strftime(customer_dob, '%m-%d'), 1, 0) AS raw_age,
       raw_age + if(raw_age < 0, 100, 0) AS age
FROM staged_transactions
WHERE customer_id IS NOT NULL AND customer_dob IS NOT NULL
