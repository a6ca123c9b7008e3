WITH attempts AS (
    SELECT *, first_value(CASE WHEN run_state = 'SUCCEEDED' THEN run_id END IGNORE NULLS) OVER later AS recovery_run_id
    FROM job_runs
    WHERE target_dataset IS NOT NULL AND run_state IN ('SUCCEEDED', 'FAILED', 'TIMEOUT')
    WINDOW later AS (
        PARTITION BY target_dataset ORDER BY started_at, run_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    )
)
SELECT f.target_dataset, first(f.run_id ORDER BY f.started_at, f.run_id) AS first_run_id,
       min(f.started_at) AS failing_since, count(*) AS failed_runs, f.recovery_run_id, r.finished_at AS recovered_at
FROM attempts f LEFT JOIN job_runs r ON r.run_id = f.recovery_run_id
WHERE f.run_state <> 'SUCCEEDED'
GROUP BY f.target_dataset, f.recovery_run_id, r.finished_at
