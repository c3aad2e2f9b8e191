date, year(date) AS year, month(date) AS month, monthname(date) AS month_name,
quarter(date) AS quarter, strftime(date, '%Y%m%d')::BIGINT AS date_id
