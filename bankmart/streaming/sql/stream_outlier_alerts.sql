SELECT arrival_id, transaction_id, customer_id, amount,
       if(amount < q[1], 'low', 'high') AS side,
       if(amount < q[1], q[1] - 1.5 * (q[2] - q[1]), q[2] + 1.5 * (q[2] - q[1])) AS fence
FROM staged_transactions, (SELECT quantile_cont(amount, [0.25, 0.75]) AS q FROM mart_transactions)
WHERE amount NOT ${quality/within_fences}
