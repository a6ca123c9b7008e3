-- Every object in the records array of every valid CRM page.
WITH listed AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.records[*]') END AS elements FROM crm_pages
), numbered AS (
    SELECT page_id, pull_id, object_name, fetched_at,
           unnest(elements) AS record, generate_subscripts(elements, 1) AS place
    FROM listed
)
SELECT * FROM numbered WHERE json_type(record) = 'OBJECT'
