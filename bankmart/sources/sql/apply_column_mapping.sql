SELECT arrival_id, transaction_id, customer_id, arrived_at::DATE AS arrival_day,
       transaction_date::TIMESTAMP AS transaction_ts, transaction_time::VARCHAR AS time_text,
       amount AS transaction_amount
FROM staged_transactions
