WITH kept AS (
    SELECT 'strict' AS profile, customer_id, transaction_date, age, amount
    FROM (${plans/etl_strict_load})
    UNION ALL
    SELECT 'basic', customer_id, transaction_date, age, amount FROM (${plans/etl_basic_load})
    UNION ALL
    SELECT 'lenient', customer_id, transaction_date::DATE, age,
           if(regexp_full_match(amount, ${functions/number_form}), amount, NULL)::DOUBLE
    FROM (${plans/etl_lenient_load})
)
SELECT profile, year(transaction_date) AS year, month(transaction_date) AS month,
       count(*) AS row_count, count(DISTINCT customer_id) AS customers,
       count(DISTINCT transaction_date) AS days, avg(age) AS avg_age, sum(amount) AS total_amount
FROM kept
GROUP BY ALL
