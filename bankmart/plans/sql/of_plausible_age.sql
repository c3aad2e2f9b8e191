-- The table "dated" with its birth dates moved back where they are "late", and ages checked.
WITH repaired AS (
    SELECT * EXCLUDE (late) REPLACE (
        if(late, customer_dob - INTERVAL 100 YEAR, customer_dob)::DATE AS customer_dob
    )
    FROM dated
)
SELECT *, year(transaction_date) - year(customer_dob) AS age
FROM repaired
WHERE age BETWEEN 18 AND 100
