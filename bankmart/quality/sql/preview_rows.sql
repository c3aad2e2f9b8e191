FROM staged_transactions ORDER BY arrived_at, arrival_id LIMIT 5
