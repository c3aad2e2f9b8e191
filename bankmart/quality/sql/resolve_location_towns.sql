WITH locations AS (
    SELECT location, count(*) AS row_count, array_to_string(regexp_extract_all(
        translate(location, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
        '[A-Z0-9\x{80}-\x{10FFFF}]+'
    ), ' ') AS name
    FROM mart_customers
    WHERE location IS NOT NULL
    GROUP BY location
), names AS (
    SELECT name AS town, sum(row_count) AS weight FROM locations WHERE name <> '' GROUP BY name
)
SELECT DISTINCT ON (location) location, town, row_count
FROM locations LEFT JOIN names ON contains(' ' || name || ' ', ' ' || town || ' ')
ORDER BY weight DESC, len(string_split(town, ' ')), town
