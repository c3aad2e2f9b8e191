CASE WHEN n = 0 THEN 'No Transactions' WHEN n <= 2 THEN 'Low Frequency'
     WHEN n <= 5 THEN 'Medium Frequency' ELSE 'High Frequency' END
