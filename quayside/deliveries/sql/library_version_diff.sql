-- uses: library_lines
WITH versions AS (
    SELECT relative_url, version_no, lag(version_no) OVER (PARTITION BY relative_url ORDER BY version_no) AS before_no
    FROM library_files
), signed AS (
    SELECT l.* REPLACE (v.version_no AS version_no), if(l.version_no = v.version_no, 1, -1) AS sign
    FROM versions v
    JOIN library_lines l ON l.relative_url = v.relative_url AND l.version_no IN (v.version_no, v.before_no)
)
SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS count_change FROM signed GROUP BY ALL HAVING sum(sign) <> 0
