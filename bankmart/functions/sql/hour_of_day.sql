CASE WHEN transaction_time BETWEEN 0 AND 235959
      AND transaction_time // 100 % 100 < 60 AND transaction_time % 100 < 60
     THEN transaction_time // 10000 END
