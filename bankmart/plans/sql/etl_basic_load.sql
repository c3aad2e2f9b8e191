WITH feed AS (FROM raw_transactions),
readings AS (${functions/date_readings}),
dated AS (
    SELECT s.* REPLACE (b.month_first AS customer_dob, t.month_first AS transaction_date),
           b.month_first >= t.month_first AS late
    FROM (SELECT DISTINCT * FROM (${plans/complete_rows})) s
    JOIN readings b ON b.date_text = s.customer_dob
    JOIN readings t ON t.date_text = s.transaction_date
)
FROM (${plans/of_plausible_age})
