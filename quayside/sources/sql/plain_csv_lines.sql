-- Every non-blank line of every delivered or library file, with its fields and its file's header.
WITH files AS (
    SELECT folder, file_path, modified_at, NULL::INTEGER AS version_no, file_text FROM csv_files
    UNION ALL
    SELECT NULL, relative_url, modified_at, version_no, file_text FROM library_files
), split AS (
    SELECT * EXCLUDE (file_text),
           regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r\n|\n|\r') AS lines
    FROM files
), numbered AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS raw_line, generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM split
), parsed AS (
    SELECT *, [nullif(trim(f, '"'), '') FOR f IN regexp_extract_all(raw_line || ',', '("[^"]*"|[^,]*),', 1)] AS fields
    FROM numbered
    WHERE trim(raw_line, ' ') <> ''
)
SELECT *, row_number() OVER file = 1 AS is_header,
       first_value([lower(coalesce(name, '')) FOR name IN fields]) OVER file AS header
FROM parsed
WINDOW file AS (PARTITION BY file_path, version_no ORDER BY line_no)
