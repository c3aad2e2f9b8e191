WITH years AS (
    SELECT unnest(generate_series(min(year(transaction_date)), max(year(transaction_date)))) AS year
    FROM mart_transactions
), counts AS (
    SELECT c.customer_id, year, count(t.customer_id) AS n
    FROM (SELECT DISTINCT customer_id, year FROM mart_customers, years) c
    LEFT JOIN mart_transactions t ON t.customer_id = c.customer_id AND year(transaction_date) = year
    GROUP BY ALL
), moves AS (
    SELECT year, lag(category) OVER (PARTITION BY customer_id ORDER BY year) AS from_category,
           category AS to_category
    FROM (SELECT *, ${functions/frequency_category} AS category FROM counts)
)
SELECT *, count(*) AS customer_count FROM moves WHERE from_category IS NOT NULL GROUP BY ALL
