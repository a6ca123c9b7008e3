-- The data lines of each library file's greatest version.
-- uses: library_lines
SELECT l.* EXCLUDE (relative_url, version_no)
FROM library_lines l
WHERE version_no = (SELECT max(version_no) FROM library_files f WHERE f.relative_url = l.relative_url)
