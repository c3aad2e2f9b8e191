WITH feed AS (FROM raw_transactions),
readings AS (${functions/date_readings}),
judged AS (
    SELECT f.*,
           year(t.fixed_format) - year(b.month_first) + if(b.month_first >= t.fixed_format, 100, 0)
               AS age,
           CASE WHEN list_bool_or([coalesce(v, '') IN ${functions/missing_tokens} FOR v IN [
                         transaction_id, customer_id, customer_dob, gender, location,
                         account_balance, transaction_date, transaction_time, amount]])
                    THEN 'missing'
                WHEN NOT (regexp_full_match(account_balance, ${functions/number_form})
                      AND regexp_full_match(transaction_time, ${functions/integer_form})
                      AND regexp_full_match(amount, ${functions/number_form})) THEN 'bad_number'
                WHEN gender NOT IN ('M', 'F') THEN 'bad_gender'
                WHEN b.month_first IS NULL THEN 'bad_birth_date'
                WHEN t.fixed_format IS NULL THEN 'bad_transaction_date'
                WHEN age < 18 THEN 'too_young'
                WHEN age > 100 THEN 'too_old' END AS reason
    FROM feed f
    LEFT JOIN readings b ON b.date_text = f.customer_dob
    LEFT JOIN readings t ON t.date_text = f.transaction_date
)
SELECT * EXCLUDE (age) FROM judged WHERE reason IS NOT NULL
