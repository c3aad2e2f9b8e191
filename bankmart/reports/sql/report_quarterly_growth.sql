SELECT *, (total_amount - prev_quarter_amount) / nullif(prev_quarter_amount, 0) * 100
              AS quarter_over_quarter_growth
FROM (
    SELECT year, quarter, count(*) AS transaction_count, sum(amount) AS total_amount,
           lag(sum(amount)) OVER (ORDER BY year, quarter) AS prev_quarter_amount
    FROM mart_transactions JOIN mart_dates ON date = transaction_date
    GROUP BY year, quarter
)
ORDER BY year, quarter
