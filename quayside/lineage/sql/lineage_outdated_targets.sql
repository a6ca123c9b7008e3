WITH last_loads AS (
    SELECT * FROM job_runs
    WHERE run_state = 'SUCCEEDED' AND target_dataset IS NOT NULL AND finished_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY target_dataset ORDER BY finished_at DESC, run_id DESC) = 1
), reads AS (
    SELECT DISTINCT target_dataset, unnest(input_datasets) AS input_dataset, started_at AS read_at FROM last_loads
)
SELECT r.*, i.finished_at AS input_loaded_at
FROM reads r JOIN last_loads i ON i.target_dataset = r.input_dataset
WHERE r.input_dataset <> r.target_dataset AND i.finished_at > r.read_at
