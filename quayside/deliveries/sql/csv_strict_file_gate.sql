-- uses: typed_payment_lines
SELECT file_path, count(line_no) AS data_lines,
       count(*) FILTER (len(fields) <> 7 OR first_misfit IS NOT NULL) AS bad_lines,
       bad_lines = 0 AS accepted, if(accepted, data_lines, 0) AS rows_loaded
FROM csv_files f LEFT JOIN typed_payment_lines USING (file_path)
WHERE f.folder = 'payments'
GROUP BY file_path
