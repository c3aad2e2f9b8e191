-- In the first three stars each cleaned row is a customer row, and meets all of that customer's
-- transactions. In the conformed star each transaction meets one customer row.
WITH kept AS (
    SELECT 'strict' AS profile, customer_id, transaction_id, age, amount
    FROM (${plans/etl_strict_load})
    UNION ALL
    SELECT 'basic', customer_id, transaction_id, age, amount FROM (${plans/etl_basic_load})
    UNION ALL
    SELECT 'lenient', customer_id, transaction_id, age,
           if(regexp_full_match(amount, ${functions/number_form}), amount, NULL)::DOUBLE
    FROM (${plans/etl_lenient_load})
), customer_rows AS (
    SELECT profile, customer_id, ${functions/age_group} AS age_group,
           sum(amount) OVER customer AS spent, count(amount) OVER customer AS amounts
    FROM kept
    WINDOW customer AS (PARTITION BY profile, customer_id)
), transactions_met AS (
    SELECT profile, age_group, count(DISTINCT transaction_id) AS total_transactions
    FROM (SELECT DISTINCT profile, customer_id, age_group FROM customer_rows)
    JOIN kept USING (profile, customer_id)
    GROUP BY ALL
)
SELECT profile, age_group, total_transactions,
       sum(spent) / nullif(sum(amounts), 0) AS avg_transaction_amount, sum(spent) AS total_amount,
       count(DISTINCT customer_id) AS unique_customers
FROM customer_rows JOIN transactions_met USING (profile, age_group)
GROUP BY ALL
UNION ALL
SELECT 'conformed', ${functions/age_group}, count(DISTINCT transaction_id), avg(amount),
       sum(amount), count(DISTINCT customer_id)
FROM (${plans/etl_conformed_load})
GROUP BY ALL
