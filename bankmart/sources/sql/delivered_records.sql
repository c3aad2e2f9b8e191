WITH split AS (
    SELECT file_path, line_no,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM csv_lines
    WHERE line_no > 1 AND ${sources/well_formed}
)
SELECT file_path, line_no, f[1] AS transaction_id, f[2] AS customer_id, f[3] AS customer_dob,
       f[4] AS gender, f[5] AS location, f[6] AS account_balance, f[7] AS transaction_date,
       f[8] AS transaction_time, f[9] AS amount
FROM split
