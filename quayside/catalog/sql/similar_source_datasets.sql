-- All qualifying pairs, by brute force.
-- uses: crawled_names
WITH names AS (
    SELECT DISTINCT dataset, regexp_replace(lower(source_name), '[^a-z0-9]', '', 'g') AS name
    FROM crawled_names
    WHERE is_latest AND name <> ''
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY dataset) AS size FROM names
)
SELECT a.dataset AS dataset_a, b.dataset AS dataset_b, count(*)::INTEGER AS shared_names,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.name = b.name AND a.dataset < b.dataset
GROUP BY a.dataset, b.dataset, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
