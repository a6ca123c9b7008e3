-- uses: crawled_names
SELECT source_name, column_name, source_name <> column_name AS is_changed, count(DISTINCT dataset) AS dataset_count
FROM crawled_names
GROUP BY ALL
