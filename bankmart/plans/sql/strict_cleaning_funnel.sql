WITH ${plans/strict_stages},
stages (stage_no, stage, rows_left, customers_left) AS (
    SELECT 1, 'raw', count(*),
           count(DISTINCT customer_id) FILTER (customer_id NOT IN ${functions/missing_tokens})
    FROM feed
    UNION ALL SELECT 2, 'complete', count(*), count(DISTINCT customer_id) FROM complete
    UNION ALL SELECT 3, 'distinct', count(*), count(DISTINCT customer_id) FROM single
    UNION ALL SELECT 4, 'gender', count(*), count(DISTINCT customer_id) FROM gendered
    UNION ALL SELECT 5, 'dates', count(*), count(DISTINCT customer_id) FROM dated
    UNION ALL SELECT 6, 'age', count(*), count(DISTINCT customer_id) FROM aged
    UNION ALL SELECT 7, 'balance_outliers', count(*), count(DISTINCT customer_id) FROM usual_balance
    UNION ALL SELECT 8, 'amount_outliers', count(*), count(DISTINCT customer_id) FROM usual_amount
    UNION ALL SELECT 9, 'age_outliers', count(*), count(DISTINCT customer_id) FROM usual_age
    UNION ALL SELECT 10, 'newest', count(*), count(DISTINCT customer_id) FROM newest
)
SELECT stage_no::BIGINT AS stage_no, stage, rows_left,
       lag(rows_left, 1, rows_left) OVER (ORDER BY stage_no) - rows_left AS rows_removed,
       customers_left
FROM stages
