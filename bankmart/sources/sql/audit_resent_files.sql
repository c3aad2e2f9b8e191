WITH files AS (
    SELECT file_path, min(delivered_at) AS delivered_at,
           list(line_text ORDER BY line_text)
               FILTER (line_no > 1 AND line_text <> '') AS content
    FROM csv_lines
    GROUP BY file_path
)
SELECT file_path, delivered_at, len(content) AS data_lines,
       first_value(file_path) OVER (PARTITION BY content ORDER BY delivered_at, file_path)
           AS first_path
FROM files
WHERE content IS NOT NULL
QUALIFY file_path <> first_path
