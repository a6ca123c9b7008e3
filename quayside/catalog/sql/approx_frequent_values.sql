SELECT source_name, value_text, count(*) AS row_estimate, (SELECT count(*) FROM invoice_changes) AS total_rows
FROM (SELECT unnest(['InvoiceNo', 'CustomerID', 'CompanyCode', 'DocStatus']) AS source_name,
             unnest([InvoiceNo, CustomerID::VARCHAR, CompanyCode, DocStatus]) AS value_text
      FROM invoice_changes)
WHERE value_text IS NOT NULL
GROUP BY source_name, value_text
HAVING 100 * count(*) >= (SELECT count(*) FROM invoice_changes)
