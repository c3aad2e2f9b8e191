SELECT month, location, count(*) AS transaction_count, sum(amount) AS total_amount,
       avg(amount) AS avg_transaction_value
FROM (${reports/with_customers_and_dates})
GROUP BY month, location
QUALIFY 10 >= row_number() OVER (
    PARTITION BY month
    ORDER BY round(sum(amount)::DECIMAL(38, 8), 2) DESC NULLS LAST, location NULLS FIRST
)
ORDER BY month, round(total_amount::DECIMAL(38, 8), 2) DESC NULLS LAST, location NULLS FIRST
