WITH crawls AS (
    SELECT dataset, crawled_at, lag(crawled_at) OVER (PARTITION BY dataset ORDER BY crawled_at) AS before_at
    FROM (SELECT DISTINCT dataset, crawled_at FROM source_columns)
    QUALIFY before_at IS NOT NULL
), named AS (
    SELECT * FROM source_columns
    WHERE source_name IS NOT NULL
    QUALIFY column_no = min(column_no) OVER (PARTITION BY dataset, crawled_at, source_name)
), earlier AS (
    SELECT n.* REPLACE (c.crawled_at AS crawled_at)
    FROM named n JOIN crawls c ON c.dataset = n.dataset AND c.before_at = n.crawled_at
), later AS (
    SELECT * FROM named SEMI JOIN crawls USING (dataset, crawled_at)
)
SELECT dataset, crawled_at, source_name,
       CASE WHEN e.column_no IS NULL THEN 'added' WHEN l.column_no IS NULL THEN 'dropped'
            WHEN e.source_type IS DISTINCT FROM l.source_type THEN 'retyped'
            WHEN e.column_no <> l.column_no THEN 'moved' END AS drift,
       e.source_type AS old_type, l.source_type AS new_type, e.column_no AS old_column_no, l.column_no AS new_column_no
FROM earlier e FULL JOIN later l USING (dataset, crawled_at, source_name)
WHERE drift IS NOT NULL
