CASE WHEN account_balance < 1000 THEN 'Low Balance'
     WHEN account_balance < 5000 THEN 'Medium Balance'
     WHEN account_balance < 10000 THEN 'High Balance' ELSE 'Very High Balance' END
