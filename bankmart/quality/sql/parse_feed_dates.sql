WITH feed AS (SELECT customer_dob, transaction_date FROM (${sources/raw_with_nulls}))
SELECT column_name, date_text, count(*) AS row_count, month_first, day_first, fixed_format,
       (month_first <> day_first) IS TRUE AS ambiguous
FROM (UNPIVOT feed ON COLUMNS(*) INTO NAME column_name VALUE date_text)
JOIN (${functions/date_readings}) USING (date_text)
GROUP BY ALL
