WITH finished AS (SELECT * FROM job_runs WHERE finished_at > started_at)
SELECT a.run_id, a.target_dataset, count(*) AS other_runs,
       count(*) FILTER (b.write_mode = 'overwrite') AS other_overwrites
FROM finished a
JOIN finished b ON b.target_dataset = a.target_dataset AND b.run_id <> a.run_id
               AND a.started_at < b.finished_at AND b.started_at < a.finished_at
GROUP BY ALL
