-- uses: distinct_changes
WITH deliveries AS (
    SELECT lag(landed_at) OVER (ORDER BY landed_at) AS silent_from, landed_at AS silent_until,
           count(*) AS backlog_changes
    FROM distinct_changes
    GROUP BY landed_at
)
SELECT silent_from, silent_until,
       date_diff('second', date_trunc('second', silent_from), date_trunc('second', silent_until)) AS silent_seconds,
       backlog_changes
FROM deliveries
WHERE silent_seconds > 3600
