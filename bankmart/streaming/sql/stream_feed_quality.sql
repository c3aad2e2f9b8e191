WITH judged AS (
    SELECT arrived_at,
           arrival_id NOT IN (
               SELECT arrival_id FROM staged_transactions WHERE COLUMNS(*) IS NOT NULL
           ) AS incomplete,
           ${functions/age} AS age,
           transaction_date + to_hours(${functions/hour_of_day})
               + to_minutes(transaction_time // 100 % 100) + to_seconds(transaction_time % 100)
               AS moment,
           floor((epoch_us(arrived_at) - epoch_us(moment)) / 1e6)::BIGINT AS delay
    FROM staged_transactions
)
SELECT arrived_at::DATE AS arrival_day, count(*) AS row_count,
       count(*) FILTER (incomplete) AS incomplete_rows,
       count(*) FILTER (age NOT BETWEEN 18 AND 100) AS bad_age_rows,
       count(*) FILTER (delay > 86400) AS late_rows, max(delay) AS max_delay_seconds
FROM judged
GROUP BY ALL
