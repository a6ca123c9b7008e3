-- uses: dataset_edges
WITH RECURSIVE reach(upstream, downstream, hops) USING KEY (upstream, downstream) AS (
    SELECT src, dst, 1 FROM dataset_edges
    UNION ALL
    SELECT DISTINCT r.upstream, e.dst, r.hops + 1
    FROM reach r JOIN dataset_edges e ON e.src = r.downstream
    WHERE e.dst <> r.upstream
      AND NOT EXISTS (SELECT 1 FROM recurring.reach k WHERE k.upstream = r.upstream AND k.downstream = e.dst)
)
SELECT *, upstream NOT IN (SELECT dst FROM dataset_edges) AS is_origin FROM reach
