SELECT *, count(*) AS copies FROM (${sources/raw_with_nulls}) GROUP BY ALL
