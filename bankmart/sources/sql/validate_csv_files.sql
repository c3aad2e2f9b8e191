WITH judged AS (
    SELECT *, ${sources/well_formed} AS well_formed,
           regexp_replace(line_text, '^\x{FEFF}', '') AS unmarked
    FROM csv_lines
)
SELECT file_path,
       bool_or(line_no = 1 AND length(unmarked) = strlen(unmarked) AND lower(unmarked) = lower(
           'TransactionID,CustomerID,CustomerDOB,CustGender,CustLocation,CustAccountBalance,'
           || 'TransactionDate,TransactionTime,TransactionAmount (INR)')) AS header_ok,
       count(*) FILTER (line_no > 1 AND well_formed) AS good_lines,
       count(*) FILTER (line_no > 1 AND NOT well_formed AND line_text <> '') AS bad_lines,
       count(*) FILTER (line_no > 1 AND line_text = '') AS blank_lines,
       min(line_no) FILTER (line_no > 1 AND NOT well_formed AND line_text <> '') AS first_bad_line
FROM judged
GROUP BY file_path
