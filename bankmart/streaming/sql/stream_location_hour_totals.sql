SELECT location, transaction_date + to_hours(${functions/hour_of_day}) AS hour_start,
       count(*) AS transaction_count, sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM staged_transactions
WHERE hour_start IS NOT NULL
GROUP BY ALL
