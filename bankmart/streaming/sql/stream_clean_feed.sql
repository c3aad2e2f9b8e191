WITH feed AS (
    SELECT file_path || ':' || line_no AS origin, * EXCLUDE (file_path, line_no)
    FROM (${sources/delivered_records})
), complete AS (${plans/complete_rows})
SELECT file_path, line_no, accepted.* EXCLUDE (origin)
FROM (${plans/distinct_day_first_rows}) accepted
JOIN csv_lines ON origin = file_path || ':' || line_no
