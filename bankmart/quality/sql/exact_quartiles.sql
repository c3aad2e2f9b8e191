WITH cells (column_name, x) AS (
    SELECT 'account_balance', account_balance FROM mart_customers
    UNION ALL SELECT 'age', age FROM mart_customers
    UNION ALL SELECT 'amount', amount FROM mart_transactions
), quartiles AS (
    SELECT column_name, count(x) AS n, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
           q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence
    FROM unnest(['account_balance', 'age', 'amount']) AS wanted (column_name)
    LEFT JOIN cells USING (column_name)
    GROUP BY column_name
)
SELECT quartiles.*, count(*) FILTER (x < lower_fence OR x > upper_fence) AS outliers
FROM quartiles LEFT JOIN cells USING (column_name)
GROUP BY ALL
