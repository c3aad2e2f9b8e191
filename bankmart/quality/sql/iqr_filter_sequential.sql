WITH adults AS (
    SELECT arrival_id, transaction_id, customer_id, account_balance, amount, ${functions/age} AS age
    FROM staged_transactions
    WHERE account_balance IS NOT NULL AND amount IS NOT NULL AND age BETWEEN 18 AND 100
), usual_balance AS (
    SELECT adults.*
    FROM adults, (SELECT quantile_cont(account_balance, [0.25, 0.75]) AS q FROM adults)
    WHERE account_balance ${quality/within_fences}
), usual_amount AS (
    SELECT usual_balance.*
    FROM usual_balance, (SELECT quantile_cont(amount, [0.25, 0.75]) AS q FROM usual_balance)
    WHERE amount ${quality/within_fences}
)
SELECT usual_amount.*
FROM usual_amount, (SELECT quantile_cont(age, [0.25, 0.75]) AS q FROM usual_amount)
WHERE age ${quality/within_fences}
