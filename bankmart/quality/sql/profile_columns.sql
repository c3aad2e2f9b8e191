WITH counts AS (
    UNPIVOT (
        SELECT 'raw_transactions' AS table_name, count(*) AS total, count(COLUMNS(*))
        FROM (${sources/raw_with_nulls})
    ) ON COLUMNS(* EXCLUDE (table_name, total)) INTO NAME column_name VALUE non_null
    UNION ALL
    UNPIVOT (
        SELECT 'staged_transactions' AS table_name, count(*) AS total, count(COLUMNS(*))
        FROM staged_transactions
    ) ON COLUMNS(* EXCLUDE (table_name, total)) INTO NAME column_name VALUE non_null
)
SELECT table_name, column_name, ordinal_position::BIGINT AS column_no,
       replace(lower(data_type), 'varchar', 'string') AS data_type,
       non_null, total - non_null AS nulls
FROM counts JOIN information_schema.columns USING (table_name, column_name)
