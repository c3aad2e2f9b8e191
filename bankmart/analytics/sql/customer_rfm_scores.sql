SELECT *,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY transaction_count) - 1) // count(*) OVER ()
           AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER () AS monetary_score
FROM (
    SELECT customer_id,
           max(max(transaction_date)) OVER () - max(transaction_date) AS recency_days,
           count(*) AS transaction_count,
           round(coalesce(sum(amount), 0)::DECIMAL(38, 8), 2)::DOUBLE AS total_amount
    FROM mart_transactions
    GROUP BY customer_id
)
