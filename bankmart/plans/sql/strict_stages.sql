feed AS (FROM raw_transactions),
readings AS (${functions/date_readings}),
complete AS (${plans/complete_rows}),
single AS (SELECT DISTINCT * FROM complete),
gendered AS (FROM single WHERE gender IN ('M', 'F')),
dated AS (
    SELECT g.* REPLACE (b.month_first AS customer_dob, t.fixed_format AS transaction_date),
           b.month_first >= t.fixed_format AS late
    FROM gendered g
    JOIN readings b ON b.date_text = g.customer_dob
    JOIN readings t ON t.date_text = g.transaction_date
    WHERE late IS NOT NULL
),
aged AS (${plans/of_plausible_age}),
usual_balance AS (
    SELECT aged.* FROM aged, (SELECT quantile_cont(account_balance, [0.25, 0.75]) AS q FROM aged)
    WHERE account_balance ${quality/within_fences}
),
usual_amount AS (
    SELECT usual_balance.*
    FROM usual_balance, (SELECT quantile_cont(amount, [0.25, 0.75]) AS q FROM usual_balance)
    WHERE amount ${quality/within_fences}
),
usual_age AS (
    SELECT usual_amount.*
    FROM usual_amount, (SELECT quantile_cont(age, [0.25, 0.75]) AS q FROM usual_amount)
    WHERE age ${quality/within_fences}
),
newest AS (
    FROM usual_age
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id
        ORDER BY (transaction_date, transaction_time, transaction_id, customer_dob, gender,
                  location, account_balance, amount, age) DESC
    )
)
