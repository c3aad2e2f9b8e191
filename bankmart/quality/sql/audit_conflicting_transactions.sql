WITH versions AS (FROM (${quality/dedup_feed_rows}) WHERE transaction_id IS NOT NULL)
SELECT transaction_id, count(*) AS versions, sum(copies)::BIGINT AS row_count,
       concat_ws(',',
           if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
           if(count(DISTINCT [customer_dob]) > 1, 'customer_dob', NULL),
           if(count(DISTINCT [gender]) > 1, 'gender', NULL),
           if(count(DISTINCT [location]) > 1, 'location', NULL),
           if(count(DISTINCT [account_balance]) > 1, 'account_balance', NULL),
           if(count(DISTINCT [transaction_date]) > 1, 'transaction_date', NULL),
           if(count(DISTINCT [transaction_time]) > 1, 'transaction_time', NULL),
           if(count(DISTINCT [amount]) > 1, 'amount', NULL)
       ) AS differing_columns
FROM versions
GROUP BY transaction_id
HAVING count(*) > 1
