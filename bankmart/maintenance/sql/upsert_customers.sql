WITH changes AS (
    SELECT DISTINCT ON (customer_id)
           customer_id, ${functions/age} AS age, gender, location, account_balance
    FROM staged_transactions
    WHERE COLUMNS(*) IS NOT NULL AND ${functions/age} BETWEEN 18 AND 100
    ${maintenance/newest_first}
)
SELECT *, 'kept' AS action FROM mart_customers ANTI JOIN changes USING (customer_id)
UNION ALL
SELECT *, 'updated' FROM changes SEMI JOIN mart_customers USING (customer_id)
UNION ALL
SELECT *, 'inserted' FROM changes ANTI JOIN mart_customers USING (customer_id)
