WITH versions AS (${quality/dedup_feed_rows})
SELECT (SELECT count(*) FROM raw_transactions) AS total_rows,
       count(*) AS distinct_rows,
       (SELECT count(*) FROM raw_transactions) - count(*) AS duplicate_rows,
       coalesce(max(copies), 0) AS most_copies,
       count(*) - (SELECT count(*) FROM versions WHERE COLUMNS(*) IS NOT NULL) AS incomplete_rows
FROM versions
