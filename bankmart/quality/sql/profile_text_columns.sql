WITH counts AS (
    SELECT column_name, cell, count(*) AS n
    FROM (UNPIVOT (${sources/raw_with_nulls}) ON COLUMNS(*) INTO NAME column_name VALUE cell)
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS value_count, count(cell) AS unique_count,
       first(cell ORDER BY n DESC, cell) AS top_value, coalesce(max(n), 0) AS top_count
FROM unnest([
    'transaction_id', 'customer_id', 'customer_dob', 'gender', 'location', 'transaction_date'
]) AS wanted (column_name)
LEFT JOIN counts USING (column_name)
GROUP BY ALL
