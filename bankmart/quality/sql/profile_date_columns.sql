WITH cells AS (
    SELECT column_name, (day - DATE '1970-01-01')::DOUBLE AS x
    FROM (
        UNPIVOT (SELECT customer_dob, transaction_date FROM staged_transactions)
        ON COLUMNS(*) INTO NAME column_name VALUE day
    )
), figures AS (
    SELECT column_name, count(x) AS value_count, avg(x) AS mean, min(x) AS min_value,
           quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM unnest(['customer_dob', 'transaction_date']) AS wanted (column_name)
    LEFT JOIN cells USING (column_name)
    GROUP BY ALL
)
SELECT column_name, value_count,
       DATE '1970-01-01' + floor(COLUMNS(* EXCLUDE (column_name, value_count)))::INTEGER
FROM figures
