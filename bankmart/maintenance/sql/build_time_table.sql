SELECT ${maintenance/calendar_columns}
FROM (SELECT DISTINCT transaction_date AS date FROM staged_transactions)
WHERE date IS NOT NULL
