-- uses: renamed_invoices
SELECT * REPLACE (nullif(company_code, '') AS company_code), 'sqlserver' AS source_system, true AS has_ts
FROM renamed_invoices
