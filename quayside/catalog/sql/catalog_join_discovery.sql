-- uses: crm_records
WITH typed AS (
    SELECT 'erp_customers' AS dataset, * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM erp_customers) ON COLUMNS(*))
    UNION ALL
    SELECT 'erp_invoices', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM erp_invoices) ON COLUMNS(*))
    UNION ALL
    SELECT 'invoice_changes', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM invoice_changes) ON COLUMNS(*))
), cells AS (
    SELECT dataset, name, value
    FROM typed JOIN information_schema.columns ON table_name = dataset AND column_name = name
    WHERE data_type IN ('VARCHAR', 'BIGINT')
    UNION ALL
    SELECT 'crm:' || object_name, member.key, member.value ->> '$'
    FROM crm_records, json_each(record) AS member
    WHERE member.type = 'VARCHAR'
), held AS (
    SELECT dataset, name, value, count(*) OVER whole AS n, max(count(*)) OVER whole = 1 AS is_unique
    FROM cells
    WHERE value <> ''
    GROUP BY dataset, name, value
    WINDOW whole AS (PARTITION BY dataset, name)
)
SELECT a.dataset AS from_dataset, a.name AS from_column, b.dataset AS to_dataset, b.name AS to_column,
       a.n AS from_values, b.n AS to_values, count(*) AS shared_values, b.is_unique AS to_is_unique
FROM held a JOIN held b ON a.value = b.value AND (a.dataset <> b.dataset OR a.name <> b.name)
GROUP BY ALL
HAVING 100 * count(*) >= 80 * from_values
