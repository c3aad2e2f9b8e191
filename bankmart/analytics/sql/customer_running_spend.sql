SELECT arrival_id, customer_id,
       row_number() OVER history AS sequence_no,
       sum(amount) OVER history AS running_amount,
       transaction_date - lag(transaction_date) OVER history AS days_since_previous,
       count(*) OVER (
           PARTITION BY customer_id ORDER BY transaction_date RANGE INTERVAL 29 DAYS PRECEDING
       ) AS rows_30_days
FROM staged_transactions
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
WINDOW history AS (
    PARTITION BY customer_id ORDER BY transaction_date, transaction_time NULLS FIRST, arrival_id
)
