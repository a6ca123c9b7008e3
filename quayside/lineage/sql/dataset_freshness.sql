WITH last_success AS (
    SELECT target_dataset, finished_at AS last_success_at, rows_written AS last_rows_written
    FROM job_runs
    WHERE run_state = 'SUCCEEDED' AND finished_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY target_dataset ORDER BY finished_at DESC, run_id DESC) = 1
)
SELECT target_dataset, count(*) AS run_count, count(*) FILTER (run_state IN ('FAILED', 'TIMEOUT')) AS failed_count,
       last_success_at, last_rows_written,
       count(*) FILTER (run_state IN ('FAILED', 'TIMEOUT') AND (started_at > last_success_at) IS NOT FALSE)
           AS failures_since,
       (last_success_at < '2025-03-25') IS NOT FALSE AS is_stale
FROM job_runs LEFT JOIN last_success USING (target_dataset)
WHERE target_dataset IS NOT NULL
GROUP BY target_dataset, last_success_at, last_rows_written
