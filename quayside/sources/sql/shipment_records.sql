-- The fields of each data record in the shipment files, where quotes protect line ends.
WITH split AS (
    SELECT file_path,
           regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM csv_files
    WHERE folder = 'shipments'
), numbered AS (
    SELECT file_path, unnest(records) AS record, generate_subscripts(records, 1) AS record_no FROM split
)
SELECT [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(record || ';', '((?:"[^"]*")+|[^;]*);', 1)] AS fields
FROM numbered
WHERE trim(record, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY record_no) > 1
