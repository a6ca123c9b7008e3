-- uses: account_records, opportunity_records, current_plan_lines
WITH numbers AS (SELECT upper(trim(CustomerNo, ' ')) AS number FROM erp_customers),
orphans(check_name, missing_value) AS (
    SELECT 'invoice_customer', CustomerID::VARCHAR FROM erp_invoices ANTI JOIN erp_customers USING (CustomerID)
    UNION ALL
    SELECT 'opportunity_account', account_id
    FROM opportunity_records o ANTI JOIN account_records a ON a.id = o.account_id
    UNION ALL
    SELECT 'account_customer', upper(trim(customer__no__c, ' '))
    FROM account_records ANTI JOIN numbers ON number = upper(trim(customer__no__c, ' '))
    UNION ALL
    SELECT 'plan_customer', upper(trim(customer_no, ' '))
    FROM current_plan_lines ANTI JOIN numbers ON number = upper(trim(customer_no, ' '))
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_value <> '' GROUP BY ALL
