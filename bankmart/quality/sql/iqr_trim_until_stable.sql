WITH RECURSIVE passes (round_no, amounts, q, fences) AS (
    SELECT 0::BIGINT, list(amount) FILTER (amount IS NOT NULL), NULL::DOUBLE[],
           ['-infinity'::DOUBLE, 'infinity'::DOUBLE]
    FROM mart_transactions
    UNION ALL
    SELECT round_no + 1, kept, quartiles,
           [round(quartiles[1] - 1.5 * (quartiles[2] - quartiles[1]), 6),
            round(quartiles[2] + 1.5 * (quartiles[2] - quartiles[1]), 6)]
    FROM (
        SELECT *, list_aggregate(kept, 'quantile_cont', [0.25, 0.75]) AS quartiles
        FROM (
            SELECT *, [x FOR x IN amounts IF x BETWEEN fences[1] AND fences[2]] AS kept FROM passes
        )
    )
    WHERE len(kept) > 0 AND (round_no = 0 OR len(kept) < len(amounts))
)
SELECT round_no, len(amounts) AS rows_in, q[1] AS q1, q[2] AS q3,
       fences[1] AS lower_fence, fences[2] AS upper_fence,
       len([x FOR x IN amounts IF x NOT BETWEEN fences[1] AND fences[2]]) AS rows_removed
FROM passes
WHERE round_no > 0
