CASE WHEN age < 25 THEN 'Young Adult' WHEN age < 40 THEN 'Adult'
     WHEN age < 60 THEN 'Middle Age' ELSE 'Senior' END
