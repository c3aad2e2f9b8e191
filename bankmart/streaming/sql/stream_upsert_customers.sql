SELECT DISTINCT ON (customer_id)
       customer_id, gender, location, account_balance, transaction_date AS last_transaction_date,
       n AS record_count, ${functions/frequency_category} AS frequency_category
FROM (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS n
    FROM staged_transactions
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
)
${maintenance/newest_first}
