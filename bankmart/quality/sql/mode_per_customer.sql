WITH backed AS (
    SELECT *, count(location) OVER (PARTITION BY customer_id, location) AS with_location,
           count(customer_dob) OVER (PARTITION BY customer_id, customer_dob) AS with_dob
    FROM staged_transactions
    WHERE customer_id IS NOT NULL
)
SELECT customer_id,
       first(location ORDER BY with_location DESC, location) AS location,
       max(with_location) AS location_rows,
       first(customer_dob ORDER BY with_dob DESC, customer_dob) AS customer_dob,
       max(with_dob) AS dob_rows,
       count(*) AS row_count
FROM backed
GROUP BY customer_id
