WITH loads AS (
    SELECT run_id, target_dataset, rows_written, quantile_disc(rows_written, 0.5) OVER recent AS usual_rows
    FROM job_runs
    WHERE run_state = 'SUCCEEDED' AND target_dataset IS NOT NULL AND rows_written IS NOT NULL
    WINDOW recent AS (PARTITION BY target_dataset ORDER BY started_at, run_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent = 5
)
SELECT *, CASE WHEN 2 * rows_written::HUGEINT < usual_rows THEN 'drop'
               WHEN rows_written > 2 * usual_rows::HUGEINT THEN 'spike' END AS anomaly
FROM loads
WHERE anomaly IS NOT NULL
