-- uses: current_accounts, current_plan_lines
SELECT CustomerID AS customer_id, CustomerNo AS customer_no,
       (SELECT count(*) FROM erp_invoices i WHERE i.CustomerID = c.CustomerID) AS invoice_count,
       (SELECT max(InvoiceDate) FROM erp_invoices i WHERE i.CustomerID = c.CustomerID) AS last_invoice_date,
       (SELECT count(*) FROM current_accounts WHERE upper(trim(customer__no__c, ' ')) = number) AS account_count,
       (SELECT min(id) FROM current_accounts WHERE upper(trim(customer__no__c, ' ')) = number) AS first_account_id,
       (SELECT count(*) FROM current_plan_lines p WHERE upper(trim(p.customer_no, ' ')) = number) AS plan_line_count
FROM (SELECT *, nullif(upper(trim(CustomerNo, ' ')), '') AS number FROM erp_customers) c
