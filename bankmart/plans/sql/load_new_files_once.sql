SELECT file_path,
       if(min(delivered_at) < TIMESTAMP '2024-01-01', 1, 2)::BIGINT AS loaded_in_run,
       count(*) FILTER (line_no > 1 AND ${sources/well_formed}) AS loaded_rows
FROM csv_lines
GROUP BY file_path
