-- uses: lineage_downstream_impact
WITH RECURSIVE mates AS (
    SELECT src AS dataset, src AS mate FROM dataset_edges
    UNION SELECT dst, dst FROM dataset_edges
    UNION SELECT a.upstream, a.downstream
          FROM lineage_downstream_impact a
          JOIN lineage_downstream_impact b ON b.upstream = a.downstream AND b.downstream = a.upstream
), grouped AS (
    SELECT dataset, min(mate) AS group_name, count(*) > 1 AS in_ring FROM mates GROUP BY dataset
), links AS (
    SELECT DISTINCT s.group_name AS src, d.group_name AS dst
    FROM dataset_edges e JOIN grouped s ON s.dataset = e.src JOIN grouped d ON d.dataset = e.dst
    WHERE s.group_name <> d.group_name
), walks AS (
    SELECT group_name, 0 AS steps FROM grouped
    UNION
    SELECT dst, steps + 1 FROM walks JOIN links ON src = group_name
)
SELECT dataset, group_name, in_ring, max(steps) AS wave FROM grouped JOIN walks USING (group_name) GROUP BY ALL
