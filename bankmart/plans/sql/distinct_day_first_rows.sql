-- The table "complete" with both dates read day first, ages checked and copies removed.
WITH readings AS (${functions/date_readings}),
dated AS (
    SELECT c.* REPLACE (b.day_first AS customer_dob, t.day_first AS transaction_date),
           b.day_first > t.day_first AS late
    FROM complete c
    JOIN readings b ON b.date_text = c.customer_dob
    JOIN readings t ON t.date_text = c.transaction_date
)
SELECT DISTINCT * FROM (${plans/of_plausible_age})
