-- Every named column of every crawl, with its landed name and whether the crawl is its dataset's last.
SELECT *, lower(regexp_replace(regexp_replace(source_name, '(.)([A-Z][a-z]+)', '\1_\2', 'g'),
                               '([a-z0-9])([A-Z])', '\1_\2', 'g')) AS column_name,
       crawled_at = max(crawled_at) OVER (PARTITION BY dataset) AS is_latest
FROM source_columns
QUALIFY source_name IS NOT NULL
