SELECT InvoiceID AS invoice_id, InvoiceDate AS invoice_date, ISOCurrency AS iso_currency, NetAmount AS net_amount,
       CustomerNo AS customer_no, CustomerName AS customer_name, CountryISO AS country_iso,
       'sqlserver' AS source_system, true AS has_ts
FROM erp_invoices LEFT JOIN erp_customers USING (CustomerID)
WHERE InvoiceDate >= DATE '2025-01-01'
