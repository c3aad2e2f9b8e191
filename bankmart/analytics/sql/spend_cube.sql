SELECT grouping(year, gender, age_group, balance_category) AS rolled_up,
       year, gender, age_group, balance_category, count(*) AS transaction_count,
       count(DISTINCT customer_id) AS unique_customers, sum(amount) AS total_amount
FROM (${reports/with_customers_and_dates})
GROUP BY CUBE (year, gender, age_group, balance_category)
HAVING count(*) > 0
