SELECT arrival_id,
       if(customer_dob >= transaction_date, customer_dob - INTERVAL 100 YEAR, customer_dob)::DATE
           AS repaired_dob,
       year(transaction_date) - year(repaired_dob) AS age,
       if(customer_dob = transaction_date, 0, age) AS age_lenient,
       make_date(year(transaction_date) - 100, 1, 1) AS cutoff_date,
       (age BETWEEN 18 AND 100) IS TRUE AS age_ok
FROM staged_transactions
