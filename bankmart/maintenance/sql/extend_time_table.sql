WITH needed AS (
    SELECT transaction_date AS date FROM mart_transactions
    UNION SELECT transaction_date FROM staged_transactions
)
SELECT *, false AS added FROM mart_dates
UNION ALL
SELECT ${maintenance/calendar_columns}, true
FROM needed ANTI JOIN mart_dates USING (date)
WHERE date IS NOT NULL
