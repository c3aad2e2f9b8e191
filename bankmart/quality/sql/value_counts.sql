SELECT column_name, value_text, count(*) AS row_count
FROM (
    UNPIVOT (SELECT gender, transaction_date::VARCHAR AS transaction_date FROM staged_transactions)
    ON COLUMNS(*) INTO NAME column_name VALUE value_text
)
GROUP BY ALL
ORDER BY column_name, row_count DESC, value_text
