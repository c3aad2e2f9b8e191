SELECT location,
       row_number() OVER (
           PARTITION BY location ORDER BY round(sum(amount)::DECIMAL(38, 8), 2) DESC, customer_id
       ) AS ranking,
       customer_id, count(*) AS transaction_count, sum(amount) AS total_amount
FROM (SELECT DISTINCT customer_id, location FROM mart_customers)
JOIN mart_transactions USING (customer_id)
GROUP BY location, customer_id
HAVING count(amount) > 0
QUALIFY ranking <= 10
