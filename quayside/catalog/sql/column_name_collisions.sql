-- uses: crawled_names
SELECT dataset, column_name, count(*) AS column_count, min(column_no) AS first_column_no,
       string_agg(source_name, '|' ORDER BY column_no) AS source_names
FROM crawled_names
WHERE is_latest
GROUP BY ALL
HAVING count(*) > 1
