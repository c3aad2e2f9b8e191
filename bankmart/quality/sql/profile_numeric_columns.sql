WITH cells AS (
    UNPIVOT (
        SELECT account_balance, transaction_time::DOUBLE AS transaction_time, amount,
               ${functions/age}::DOUBLE AS age
        FROM staged_transactions
    ) ON COLUMNS(*) INTO NAME column_name VALUE x
)
SELECT column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM unnest(['account_balance', 'transaction_time', 'amount', 'age']) AS wanted (column_name)
LEFT JOIN cells USING (column_name)
GROUP BY ALL
