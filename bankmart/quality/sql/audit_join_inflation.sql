WITH paired AS (
    SELECT gender, amount, count(*) OVER customer AS partners, sum(amount) OVER customer AS spent
    FROM staged_transactions
    WHERE customer_id IS NOT NULL
    WINDOW customer AS (PARTITION BY customer_id)
)
SELECT gender, sum(partners)::BIGINT AS joined_rows, sum(spent) AS joined_amount,
       count(*) AS true_rows, sum(amount) AS true_amount,
       joined_amount / nullif(true_amount, 0) AS inflation
FROM paired
GROUP BY gender
