CASE WHEN hour_of_day BETWEEN 6 AND 11 THEN 'Morning'
     WHEN hour_of_day BETWEEN 12 AND 16 THEN 'Afternoon'
     WHEN hour_of_day BETWEEN 17 AND 21 THEN 'Evening' ELSE 'Night' END
