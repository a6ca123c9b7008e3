-- uses: crm_records
WITH members AS (
    SELECT object_name, fetched_at, member.key AS field_name, nullif(member.type, 'NULL') AS kind
    FROM crm_records, json_each(record) AS member
)
SELECT object_name, field_name,
       CASE WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            ELSE 'string' END AS data_type,
       count(*) AS present_count, count(*) - count(kind) AS null_count, min(fetched_at) AS first_seen_at
FROM members
GROUP BY object_name, field_name
