SELECT *, (round(total_amount::DECIMAL(38, 8), 2) - round(prev_amount::DECIMAL(38, 8), 2))
              / nullif(round(prev_amount::DECIMAL(38, 8), 2), 0) * 100 AS growth_percent
FROM (
    SELECT location, year, month, sum(amount) AS total_amount,
           sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY year, month), 0) * 100
               AS share_percent,
           lag(sum(amount)) OVER (PARTITION BY location ORDER BY year, month) AS prev_amount
    FROM (${reports/with_customers_and_dates})
    GROUP BY location, year, month
)
