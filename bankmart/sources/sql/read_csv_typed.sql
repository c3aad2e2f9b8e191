WITH texts AS (
    SELECT if(COLUMNS(*) IN ${functions/missing_tokens}, NULL, COLUMNS(*))
    FROM (${sources/read_csv_folder})
), judged AS (
    SELECT *,
           regexp_full_match(account_balance, ${functions/number_form}) AS balance_ok,
           regexp_full_match(transaction_time, ${functions/integer_form}) AS time_ok,
           regexp_full_match(amount, ${functions/number_form}) AS amount_ok
    FROM texts
)
SELECT transaction_id, customer_id, customer_dob, gender, location,
       if(balance_ok, account_balance, NULL)::DOUBLE AS account_balance,
       transaction_date,
       if(time_ok, transaction_time, NULL)::BIGINT AS transaction_time,
       if(amount_ok, amount, NULL)::DOUBLE AS amount,
       (balance_ok AND time_ok AND amount_ok) IS FALSE AS unreadable
FROM judged
