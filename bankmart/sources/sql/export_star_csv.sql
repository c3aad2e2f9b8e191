WITH measured AS (
    UNPIVOT (
        SELECT 'mart_customers' AS table_name, ${sources/column_figures} FROM mart_customers
    ) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE figures
    UNION ALL
    UNPIVOT (
        SELECT 'mart_transactions' AS table_name, ${sources/column_figures} FROM mart_transactions
    ) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE figures
    UNION ALL
    UNPIVOT (
        SELECT 'mart_dates' AS table_name, ${sources/column_figures} FROM mart_dates
    ) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE figures
)
SELECT table_name, column_name, unnest(figures) FROM measured
