WITH RECURSIVE prints AS (
    SELECT DISTINCT customer_id, customer_dob, gender, location, account_balance
    FROM staged_transactions
    WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM prints a JOIN prints b USING (customer_dob, gender, location, account_balance)
    WHERE account_balance <> 0
), reached (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM prints
    UNION
    SELECT customer_id, other FROM reached JOIN links ON one = other_id
)
SELECT customer_id, min(other_id) AS person_id, count(*) AS id_count
FROM reached
GROUP BY customer_id
