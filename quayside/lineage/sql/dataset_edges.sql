-- Which dataset a successful run read to write which other.
SELECT DISTINCT *
FROM (SELECT unnest(input_datasets) AS src, target_dataset AS dst FROM job_runs WHERE run_state = 'SUCCEEDED')
WHERE src <> dst
