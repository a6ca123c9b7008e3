-- The columns of the typed sources, in order, with Spark's names for their types.
SELECT dataset, ordinal::INTEGER AS ordinal, column_name AS source_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type
FROM (SELECT 'erp_customers' AS dataset, row_number() OVER () AS ordinal, * FROM (DESCRIBE erp_customers)
      UNION ALL SELECT 'erp_invoices', row_number() OVER (), * FROM (DESCRIBE erp_invoices)
      UNION ALL SELECT 'invoice_changes', row_number() OVER (), * FROM (DESCRIBE invoice_changes))
