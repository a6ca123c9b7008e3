-- The change rows under their landed names, repeats included.
SELECT header__change_seq, header__change_oper, header__timestamp, LandedAt AS landed_at,
       InvoiceID AS invoice_id, InvoiceNo AS invoice_no, CustomerID AS customer_id, CompanyCode AS company_code,
       InvoiceDate AS invoice_date, DocStatus AS doc_status, ISOCurrency AS iso_currency,
       NetAmount AS net_amount, VATAmount AS vat_amount, IsExport AS is_export, MemoText AS memo_text
FROM invoice_changes
