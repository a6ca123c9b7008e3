-- uses: plain_csv_lines
WITH declared AS (
    SELECT folder, list(lower(source_name) ORDER BY column_no) AS expected FROM schema_files GROUP BY folder
), headers AS (
    SELECT f.file_path, expected, coalesce(l.header, []) AS found
    FROM csv_files f JOIN declared USING (folder)
    LEFT JOIN plain_csv_lines l ON l.file_path = f.file_path AND l.folder = f.folder AND l.is_header
)
SELECT file_path,
       CASE WHEN len(found) = 0 THEN 'empty' WHEN found = expected THEN 'match'
            WHEN list_sort(found) = list_sort(expected) THEN 'reordered' ELSE 'differs' END AS verdict,
       len(found)::INTEGER AS name_count,
       array_to_string(list_sort(list_distinct([n FOR n IN expected IF n NOT IN found])), ',') AS missing_names,
       array_to_string(list_sort(list_distinct([n FOR n IN found IF n NOT IN expected])), ',') AS extra_names
FROM headers
