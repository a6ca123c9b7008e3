-- uses: typed_source_columns
WITH cells AS (
    SELECT 'erp_customers' AS dataset, * FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_customers)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_invoices', * FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_invoices)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'invoice_changes', * FROM (SELECT COLUMNS(*)::VARCHAR FROM invoice_changes)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
), typed AS (
    SELECT t.dataset, t.source_name, t.data_type, c.name, c.cell,
           if(data_type = 'timestamp_ntz', split_part(cell, '.', 1), cell) AS shown,
           CASE WHEN regexp_matches(data_type, 'int|decimal') THEN cell::DECIMAL(38, 2) END AS number
    FROM typed_source_columns t LEFT JOIN cells c ON c.dataset = t.dataset AND c.name = t.source_name
)
SELECT dataset, source_name, count(name) AS row_count, count(name) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       coalesce(arg_min(shown, number), min(shown) FILTER (cell IS NOT NULL)) AS min_value,
       coalesce(arg_max(shown, number), max(shown) FILTER (cell IS NOT NULL)) AS max_value,
       (max(length(cell)) FILTER (data_type = 'string'))::INTEGER AS max_length
FROM typed
GROUP BY dataset, source_name
