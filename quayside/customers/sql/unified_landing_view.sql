-- uses: account_records, current_plan_lines
SELECT 'sqlserver' AS source_system, CustomerNo AS customer_no, CustomerName AS customer_name,
       EMailAddress AS e_mail_address, CountryISO AS country_iso, NULL::DOUBLE AS annual_revenue,
       NULL::VARCHAR AS account_owner
FROM erp_customers
UNION ALL
SELECT 'salesforce', customer__no__c, name, billing__email__c, record ->> '$.BillingAddress.country',
       annual_revenue, NULL
FROM account_records
UNION ALL
SELECT 'sharepoint', customer_no, NULL, NULL, NULL, NULL, account_owner FROM current_plan_lines
