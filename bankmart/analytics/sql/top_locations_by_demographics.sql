SELECT year, month, gender, age_group,
       row_number() OVER (
           PARTITION BY year, month, gender, age_group
           ORDER BY round(sum(amount)::DECIMAL(38, 8), 2) DESC NULLS LAST, location NULLS FIRST
       ) AS ranking,
       location, count(*) AS transaction_count, sum(amount) AS total_amount
FROM (${reports/with_customers_and_dates})
GROUP BY year, month, gender, age_group, location
QUALIFY ranking <= 3
