WITH feed AS (${sources/delivered_records}),
evidence AS (
    SELECT file_path, column_name,
           count(*) FILTER (day(day_first) > 12 AND first_field > 12) AS day_first_only,
           count(*) FILTER (day(day_first) > 12 AND first_field <= 12) AS month_first_only,
           count(*) FILTER (day_first <> month_first) AS ambiguous
    FROM (
        SELECT *, TRY_CAST(split_part(date_text, '/', 1) AS INTEGER) AS first_field
        FROM feed
        UNPIVOT INCLUDE NULLS (date_text FOR column_name IN (customer_dob, transaction_date))
    )
    LEFT JOIN (${functions/date_readings}) USING (date_text)
    GROUP BY ALL
), weighed AS (
    SELECT *, CASE WHEN month_first_only > day_first_only THEN 'month_first'
                   WHEN day_first_only > 0 THEN 'day_first' END AS dominant_order,
           greatest(day_first_only, month_first_only)
               / nullif(day_first_only + month_first_only, 0) AS dominant_share
    FROM evidence
)
SELECT * EXCLUDE (dominant_order, dominant_share),
       CASE WHEN dominant_share >= 0.9 THEN dominant_order
            WHEN dominant_share > 0 THEN 'mixed' ELSE 'unknown' END AS date_order,
       dominant_order, dominant_share
FROM weighed
