SELECT transaction_id, transaction_date, transaction_time, amount, customer_id, gender, location,
       year, quarter, month_name, hour_of_day, time_of_day, age_group, balance_category
FROM (${reports/with_customers_and_dates})
