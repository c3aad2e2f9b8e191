WITH lines AS (
    SELECT file_path, line_no, if(line_no = 1, translate(
        regexp_replace(line_text, '^\x{FEFF}', ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), line_text) AS line
    FROM partner_lines
), split AS (
    SELECT file_path, line_no,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM lines
    WHERE regexp_full_match(line, '([^",]*|"([^"]|"")*")(,([^",]*|"([^"]|"")*"))*')
), headers AS (
    SELECT file_path, len(f) AS width, [list_position(f, name) FOR name IN [
        'transactionid', 'customerid', 'customerdob', 'custgender', 'custlocation',
        'custaccountbalance', 'transactiondate', 'transactiontime', 'transactionamount (inr)'
    ]] AS p
    FROM split
    WHERE line_no = 1
)
SELECT file_path, line_no, f[p[1]] AS transaction_id, f[p[2]] AS customer_id,
       f[p[3]] AS customer_dob, f[p[4]] AS gender, f[p[5]] AS location, f[p[6]] AS account_balance,
       f[p[7]] AS transaction_date, f[p[8]] AS transaction_time, f[p[9]] AS amount
FROM split JOIN headers USING (file_path)
WHERE line_no > 1 AND len(f) = width AND list_count(p) = 9
