SELECT *, ${functions/age_group} AS age_group, ${functions/balance_category} AS balance_category,
       ${functions/hour_of_day} AS hour_of_day, ${functions/time_of_day} AS time_of_day
FROM mart_transactions JOIN mart_customers USING (customer_id)
