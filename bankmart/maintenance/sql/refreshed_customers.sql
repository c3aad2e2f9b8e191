WITH records AS (
    SELECT *, coalesce(${functions/age} BETWEEN 18 AND 100, false) AND arrival_id IN (
        SELECT arrival_id FROM staged_transactions WHERE COLUMNS(*) IS NOT NULL
    ) AS usable
    FROM (${maintenance/identified_records})
), newest AS (
    SELECT DISTINCT ON (customer_id) *
    FROM records
    ORDER BY usable DESC, transaction_date DESC, transaction_time DESC NULLS LAST,
             transaction_id DESC, arrived_at DESC, arrival_id DESC
), changes AS (
    SELECT customer_id, gender
    FROM newest
    WHERE customer_id NOT IN (SELECT customer_id FROM mart_customers) OR usable AND NOT EXISTS (
        FROM mart_transactions AS held
        WHERE held.customer_id = newest.customer_id
          AND (held.transaction_date, coalesce(held.transaction_time, -1e18), held.transaction_id)
              > (newest.transaction_date, newest.transaction_time::DOUBLE, newest.transaction_id)
    )
)
SELECT customer_id, gender FROM mart_customers ANTI JOIN changes USING (customer_id)
UNION ALL
FROM changes
