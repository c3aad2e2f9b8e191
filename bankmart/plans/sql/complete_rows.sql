-- The rows of the table "feed" that lack nothing and whose numbers can be read.
SELECT * REPLACE (
    TRY_CAST(account_balance AS DOUBLE) AS account_balance,
    TRY_CAST(transaction_time AS BIGINT) AS transaction_time,
    TRY_CAST(amount AS DOUBLE) AS amount
)
FROM feed
WHERE COLUMNS(*) NOT IN ${functions/missing_tokens}
  AND regexp_full_match(account_balance, ${functions/number_form})
  AND regexp_full_match(transaction_time, ${functions/integer_form})
  AND regexp_full_match(amount, ${functions/number_form})
