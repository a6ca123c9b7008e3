-- The invoices under their landed names.
SELECT InvoiceID AS invoice_id, InvoiceNo AS invoice_no, CustomerID AS customer_id, CompanyCode AS company_code,
       InvoiceDate AS invoice_date, DocStatus AS doc_status, ISOCurrency AS iso_currency,
       NetAmount AS net_amount, VATAmount AS vat_amount, IsExport AS is_export, MemoText AS memo_text,
       ModifiedAt AS modified_at
FROM erp_invoices
