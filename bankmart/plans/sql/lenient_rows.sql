-- What the lenient load keeps of the table "feed".
WITH complete AS (FROM feed WHERE COLUMNS(*) <> '')
SELECT * REPLACE (
    customer_dob::TIMESTAMP AS customer_dob, transaction_date::TIMESTAMP AS transaction_date
)
FROM (${plans/distinct_day_first_rows})
