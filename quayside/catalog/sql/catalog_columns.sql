-- uses: typed_source_columns
WITH own AS (
    SELECT *, lower(regexp_replace(regexp_replace(source_name, '(.)([A-Z][a-z]+)', '\1_\2', 'g'),
                                   '([a-z0-9])([A-Z])', '\1_\2', 'g')) AS column_name
    FROM typed_source_columns
), audit AS (
    SELECT dataset, unnest(['ingestion_timestamp', 'source_system']) AS column_name,
           unnest(['timestamp', 'string']) AS audit_type
    FROM (SELECT DISTINCT dataset FROM own)
)
SELECT dataset, (row_number() OVER (PARTITION BY dataset ORDER BY own.ordinal NULLS LAST, column_name))::INTEGER AS ordinal,
       CASE WHEN audit_type IS NULL THEN source_name END AS source_name, column_name,
       coalesce(audit_type, data_type) AS data_type
FROM own FULL JOIN audit USING (dataset, column_name)
