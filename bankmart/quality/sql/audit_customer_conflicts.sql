SELECT customer_id, count(*) AS row_count, count(DISTINCT customer_dob) AS birth_dates,
       count(DISTINCT gender) AS genders, count(DISTINCT location) AS locations
FROM staged_transactions
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING birth_dates > 1 OR genders > 1 OR locations > 1
