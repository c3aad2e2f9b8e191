-- The clean transactions of the table "feed", each with its customer's newest details.
WITH complete AS (${plans/complete_rows}),
survivors AS (${plans/distinct_day_first_rows})
SELECT transaction_id, transaction_date, transaction_time, amount, customer_id,
       first_value(age) OVER newest_first AS age,
       first_value(gender) OVER newest_first AS gender,
       first_value(location) OVER newest_first AS location,
       first_value(account_balance) OVER newest_first AS account_balance,
       strftime(transaction_date, '%Y%m%d')::BIGINT AS date_id
FROM survivors
WINDOW newest_first AS (
    PARTITION BY customer_id
    ORDER BY (transaction_date, transaction_time, transaction_id, age, gender, location,
              account_balance) DESC
)
