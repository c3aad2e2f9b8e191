WITH feed AS MATERIALIZED (SELECT * EXCLUDE (line_no) FROM (${sources/read_csv_by_header})),
spellings AS (
    SELECT date_text, regexp_replace(
        date_text, '[ T]([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$', ''
    ) AS day_text
    FROM (SELECT customer_dob AS date_text FROM feed UNION SELECT transaction_date FROM feed)
), fields AS (
    SELECT date_text, regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS iso,
           regexp_full_match(day_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') AS is_short,
           [TRY_CAST(field AS INTEGER) FOR field IN regexp_split_to_array(day_text, '[/-]')] AS f,
           CASE WHEN iso THEN f[1] WHEN is_short THEN f[3] + if(f[3] >= 75, 1900, 2000)
                WHEN regexp_full_match(day_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN f[3]
           END AS y
    FROM spellings
), readings AS (
    SELECT date_text,
           TRY_CAST(concat_ws('-', y, f[2], if(iso, f[3], f[1])) AS DATE) AS day_first,
           if(iso, day_first, TRY_CAST(concat_ws('-', y, f[1], f[2]) AS DATE)) AS month_first
    FROM fields
    WHERE y BETWEEN 1678 AND 2261
), dates AS (
    SELECT DISTINCT file_path, date_text, if(
        count(month_first) OVER file > count(day_first) OVER file,
        coalesce(month_first, day_first), coalesce(day_first, month_first)
    ) AS date
    FROM (SELECT file_path, unnest([customer_dob, transaction_date]) AS date_text FROM feed)
    JOIN readings USING (date_text)
    WINDOW file AS (PARTITION BY file_path)
), dated AS (
    SELECT c.* EXCLUDE (file_path) REPLACE (b.date AS customer_dob, t.date AS transaction_date),
           b.date > t.date AS late
    FROM (${plans/complete_rows}) c
    JOIN dates b ON b.file_path = c.file_path AND b.date_text = c.customer_dob
    JOIN dates t ON t.file_path = c.file_path AND t.date_text = c.transaction_date
)
SELECT DISTINCT * FROM (${plans/of_plausible_age})
