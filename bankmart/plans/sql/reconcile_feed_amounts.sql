WITH feed AS (${sources/raw_with_nulls}),
readings AS (${functions/date_readings}),
typed AS (
    SELECT f.* REPLACE (
               b.day_first - to_years(if(b.day_first > t.day_first, 100, 0)) AS customer_dob,
               t.day_first AS transaction_date,
               if(regexp_full_match(account_balance, ${functions/number_form}),
                  account_balance, NULL)::DOUBLE AS account_balance,
               if(regexp_full_match(transaction_time, ${functions/integer_form}),
                  transaction_time, NULL)::BIGINT AS transaction_time,
               if(regexp_full_match(amount, ${functions/number_form}),
                  amount, NULL)::DOUBLE AS amount
           ),
           list_count([transaction_id, customer_id, customer_dob, gender, location,
                       account_balance, transaction_date, transaction_time, amount]) AS present,
           year(t.day_first) - year(b.day_first) + if(b.day_first > t.day_first, 100, 0) AS age
    FROM feed f
    LEFT JOIN readings b ON b.date_text = f.customer_dob
    LEFT JOIN readings t ON t.date_text = f.transaction_date
), judged AS (
    SELECT amount,
           CASE WHEN present < 9 THEN 'missing'
                WHEN account_balance + transaction_time + amount IS NULL THEN 'bad_number'
                WHEN customer_dob IS NULL THEN 'bad_birth_date'
                WHEN transaction_date IS NULL THEN 'bad_transaction_date'
                WHEN age < 18 THEN 'too_young'
                WHEN age > 100 THEN 'too_old'
                WHEN row_number() OVER (PARTITION BY typed) > 1 THEN 'copy'
                ELSE 'loaded' END AS outcome
    FROM typed
)
SELECT outcome, count(*) AS row_count, count(*) - count(amount) AS rows_without_amount,
       sum(amount) AS total_amount
FROM judged
GROUP BY outcome
