WITH gaps AS (
    SELECT date + 1 AS gap_start, lead(date) OVER (ORDER BY date) - 1 AS gap_end
    FROM mart_dates
    QUALIFY gap_start <= gap_end
)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS gap_days,
       count(transaction_date) AS lost_transactions, sum(amount) AS lost_amount
FROM gaps LEFT JOIN mart_transactions ON transaction_date BETWEEN gap_start AND gap_end
GROUP BY ALL
