WITH feed AS (FROM raw_transactions)
FROM (${plans/conformed_rows})
