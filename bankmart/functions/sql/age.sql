(year(transaction_date) - year(customer_dob) + if(customer_dob >= transaction_date, 100, 0))
