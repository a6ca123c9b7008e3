-- uses: finance_documents
SELECT payload_id, endpoint,
       CASE WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'missing'
            WHEN document IS NULL THEN 'corrupt'
            WHEN json_type(document) = 'OBJECT' THEN 'object'
            WHEN json_type(document) <> 'ARRAY' THEN 'scalar'
            WHEN json_array_length(document) = 0 THEN 'empty_array'
            WHEN json_array_length(document) = len(objects) THEN 'object_array'
            ELSE 'other_array' END AS shape,
       len(objects) AS row_count, shape NOT IN ('object', 'empty_array', 'object_array') AS quarantined
FROM finance_documents
