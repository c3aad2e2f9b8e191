SELECT year(transaction_date) AS year, quarter(transaction_date) AS quarter,
       count(*) AS transaction_count, sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM (${maintenance/merge_transactions})
GROUP BY ALL
