WITH kept AS (
    SELECT DISTINCT * FROM raw_transactions
    WHERE COLUMNS(*) NOT IN ${functions/missing_tokens} AND gender IN ('M', 'F')
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id, location) AS locations,
           count(*) OVER (PARTITION BY customer_id, customer_dob) AS births
    FROM kept
), feed AS (
    SELECT * EXCLUDE (locations, births) REPLACE (
        first_value(location) OVER (PARTITION BY customer_id ORDER BY locations DESC, location)
            AS location,
        first_value(customer_dob) OVER (PARTITION BY customer_id ORDER BY births DESC, customer_dob)
            AS customer_dob
    )
    FROM counted
)
FROM (${plans/lenient_rows})
