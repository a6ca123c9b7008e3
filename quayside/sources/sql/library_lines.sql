-- The data lines of every version in the document library, by position.
-- uses: plain_csv_lines
SELECT file_path AS relative_url, version_no, fields[1] AS customer_no, fields[2] AS account_owner,
       fields[3] AS target2025_usd, fields[4] AS review_date, fields[5] AS remarks
FROM plain_csv_lines
WHERE version_no IS NOT NULL AND NOT is_header
