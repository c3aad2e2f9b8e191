WITH cells AS (
    SELECT file_path, column_name, cell, coalesce(cell, '') IN ${functions/missing_tokens} AS absent
    FROM (${sources/delivered_records})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_path, line_no))))
), tallies AS (
    SELECT file_path, column_name,
           count(*) FILTER (NOT absent) AS non_missing,
           count(*) FILTER (absent) AS missing,
           count(*) FILTER (regexp_full_match(cell, ${functions/integer_form})) AS integers,
           count(*) FILTER (regexp_full_match(cell, ${functions/number_form})) AS numbers
    FROM cells
    GROUP BY ALL
)
SELECT file_path, column_name,
       CASE WHEN integers = non_missing AND missing = 0 THEN 'bigint'
            WHEN numbers = non_missing THEN 'double' ELSE 'string' END AS inferred_type,
       non_missing, missing
FROM tallies
