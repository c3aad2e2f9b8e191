WITH changes AS (${maintenance/last_arrivals})
SELECT *, 'kept' AS action FROM mart_transactions ANTI JOIN changes USING (transaction_id)
UNION ALL
SELECT *, 'updated' FROM changes SEMI JOIN mart_transactions USING (transaction_id)
UNION ALL
SELECT *, 'inserted' FROM changes ANTI JOIN mart_transactions USING (transaction_id)
