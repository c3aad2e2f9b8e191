WITH days AS (
    SELECT DISTINCT ON (customer_id, transaction_date) *
    FROM staged_transactions
    WHERE COLUMNS(['customer_id', 'transaction_date', 'gender', 'location']) IS NOT NULL
    ${maintenance/newest_first}
), starts AS (
    FROM days
    QUALIFY [gender, location] IS DISTINCT FROM
            lag([gender, location]) OVER (PARTITION BY customer_id ORDER BY transaction_date)
)
SELECT customer_id, row_number() OVER by_day AS version_no, gender, location,
       transaction_date AS valid_from, lead(transaction_date) OVER by_day AS valid_to
FROM starts
WINDOW by_day AS (PARTITION BY customer_id ORDER BY transaction_date)
