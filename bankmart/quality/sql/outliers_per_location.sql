SELECT arrival_id, location, amount,
       round(q[1] - 1.5 * (q[2] - q[1]), 6) AS lower_fence,
       round(q[2] + 1.5 * (q[2] - q[1]), 6) AS upper_fence
FROM (
    SELECT *, quantile_cont(amount, [0.25, 0.75]) OVER (PARTITION BY location) AS q
    FROM staged_transactions
)
WHERE amount NOT BETWEEN lower_fence AND upper_fence
