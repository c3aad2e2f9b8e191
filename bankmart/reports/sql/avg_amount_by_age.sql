SELECT ${functions/age} AS age, count(*) AS transaction_count, avg(amount) AS avg_amount
FROM (
    SELECT DISTINCT * EXCLUDE (arrival_id, arrived_at)
    FROM staged_transactions
    WHERE COLUMNS(*) IS NOT NULL
)
WHERE age BETWEEN 18 AND 100
GROUP BY ALL
ORDER BY age
