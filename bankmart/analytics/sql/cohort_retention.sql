WITH members AS (
    SELECT customer_id, date_trunc('quarter', min(transaction_date))::DATE AS cohort_start
    FROM mart_transactions
    GROUP BY customer_id
)
SELECT cohort_start, date_diff('quarter', cohort_start, transaction_date) AS quarters_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, sum(amount) AS total_amount
FROM (SELECT *, count(*) OVER (PARTITION BY cohort_start) AS cohort_size FROM members)
JOIN mart_transactions USING (customer_id)
GROUP BY cohort_start, quarters_since, cohort_size
