-- uses: plain_csv_lines
WITH cells AS (
    SELECT s.*, l.line_no, l.fields[s.column_no] AS cell
    FROM schema_files s LEFT JOIN plain_csv_lines l ON l.folder = s.folder AND NOT l.is_header
)
SELECT folder, column_no, source_name, count(line_no) AS row_count, count(line_no) - count(cell) AS null_count,
       count(cell) FILTER (NOT CASE declared_type
           WHEN 'bigint' THEN regexp_full_match(cell, '[0-9]{1,18}')
           WHEN 'decimal' THEN regexp_full_match(cell, '-?[0-9]{1,16}(\.[0-9]{1,2})?')
           WHEN 'date' THEN regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND cell >= '0001'
                            AND try_strptime(cell, '%Y-%m-%d') IS NOT NULL
           WHEN 'timestamp' THEN regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                 AND cell >= '0001' AND try_strptime(cell, '%Y-%m-%d %H:%M:%S') IS NOT NULL
           ELSE true END) AS bad_count,
       bad_count = 0 AND NOT (is_required AND null_count > 0) AS passed
FROM cells
GROUP BY folder, column_no, source_name, is_required
