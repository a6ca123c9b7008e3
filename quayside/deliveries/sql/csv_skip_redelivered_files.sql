SELECT file_path, folder,
       first_value(file_path) OVER copies AS original_path, row_number() OVER copies > 1 AS is_skipped,
       strlen(file_text) AS byte_count
FROM csv_files
WINDOW copies AS (PARTITION BY folder, file_text ORDER BY modified_at, file_path)
