WITH feed AS (FROM raw_transactions),
cells AS (
    SELECT column_name, cell,
           if(regexp_full_match(cell, ${functions/integer_form}), cell, NULL)::BIGINT
               AS transaction_time
    FROM feed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), judged AS (
    SELECT column_name, cell,
           CASE column_name
               WHEN 'transaction_id' THEN regexp_full_match(cell, 'T[0-9]+')
               WHEN 'customer_id' THEN regexp_full_match(cell, 'C[0-9]+')
               WHEN 'customer_dob' THEN coalesce(month_first, day_first) IS NOT NULL
               WHEN 'gender' THEN cell IN ('M', 'F')
               WHEN 'location' THEN true
               WHEN 'transaction_date' THEN fixed_format IS NOT NULL
               WHEN 'transaction_time' THEN ${functions/hour_of_day} IS NOT NULL
               ELSE regexp_full_match(cell, ${functions/number_form})
           END AS has_form
    FROM cells LEFT JOIN (${functions/date_readings}) ON date_text = cell
)
SELECT column_name,
       CASE WHEN coalesce(cell, '') IN ${functions/missing_tokens} THEN 'missing'
            WHEN has_form THEN 'ok' ELSE 'invalid' END AS status,
       count(*) AS row_count, min(cell) AS example
FROM judged
GROUP BY ALL
