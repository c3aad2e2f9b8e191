WITH records AS (${maintenance/identified_records})
SELECT 'history' AS table_name, count(*) AS row_count, sum(amount) AS total FROM records
UNION ALL
SELECT 'customers', count(*), sum(account_balance)
FROM (SELECT DISTINCT ON (customer_id) * FROM records ORDER BY arrived_at DESC, arrival_id DESC)
UNION ALL
SELECT 'transactions', count(*), sum(amount) FROM (${maintenance/last_arrivals})
UNION ALL
SELECT 'dates', count(DISTINCT transaction_date), NULL FROM records
