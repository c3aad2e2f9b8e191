SELECT DISTINCT ON (transaction_id)
       transaction_id, transaction_date, transaction_time, amount, customer_id
FROM (${maintenance/identified_records})
ORDER BY arrived_at DESC, arrival_id DESC
