SELECT *, 'sqlserver' AS source_system, true AS has_ts FROM erp_invoices
