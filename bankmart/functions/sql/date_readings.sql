-- Every date spelling of the table "feed" under the three date rules.
WITH spellings AS (
    SELECT customer_dob AS date_text FROM feed UNION SELECT transaction_date FROM feed
), fields AS (
    SELECT date_text,
           TRY_CAST(split_part(date_text, '/', 1) AS INTEGER) AS a,
           TRY_CAST(split_part(date_text, '/', 2) AS INTEGER) AS b,
           TRY_CAST(split_part(date_text, '/', 3) AS INTEGER) AS y,
           regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') AS is_short,
           regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AS is_long
    FROM spellings
), years AS (
    SELECT *,
           CASE WHEN is_short THEN y + if(y >= 75, 1900, 2000)
                WHEN is_long AND y BETWEEN 1678 AND 2261 THEN y END AS flexible_year,
           CASE WHEN is_short THEN y + if(y >= 69, 1900, 2000) END AS fixed_year
    FROM fields
)
SELECT date_text,
       TRY_CAST(flexible_year || '-' || if(a > 12, b || '-' || a, a || '-' || b) AS DATE)
           AS month_first,
       TRY_CAST(flexible_year || '-' || if(b > 12, a || '-' || b, b || '-' || a) AS DATE)
           AS day_first,
       TRY_CAST(fixed_year || '-' || b || '-' || a AS DATE) AS fixed_format
FROM years
