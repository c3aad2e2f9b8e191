FROM (${reports/with_customers}) JOIN mart_dates ON date = transaction_date
