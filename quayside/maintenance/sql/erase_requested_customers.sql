SELECT CustomerID AS customer_id,
       (SELECT count(*) FROM erp_invoices i WHERE i.CustomerID = c.CustomerID) AS invoice_rows,
       (SELECT count(*) FROM invoice_changes i WHERE i.CustomerID = c.CustomerID) AS change_rows,
       0::BIGINT AS rows_left
FROM erp_customers c
WHERE EraseRequested
