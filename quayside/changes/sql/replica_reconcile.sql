-- uses: distinct_changes, renamed_invoices
WITH replica AS (
    SELECT * FROM distinct_changes
    WHERE changed_at < '2025-03-01'
    QUALIFY change_seq = max(change_seq) OVER (PARTITION BY invoice_id) AND change_oper <> 'D'
)
SELECT coalesce(s.invoice_id, r.invoice_id) AS invoice_id,
       CASE WHEN r.invoice_id IS NULL THEN 'only_in_source' WHEN s.invoice_id IS NULL THEN 'only_in_replica'
            ELSE 'differs' END AS finding,
       CASE WHEN finding = 'differs' THEN concat_ws(',',
           CASE WHEN s.invoice_no IS DISTINCT FROM r.invoice_no THEN 'invoice_no' END,
           CASE WHEN s.customer_id IS DISTINCT FROM r.customer_id THEN 'customer_id' END,
           CASE WHEN s.company_code IS DISTINCT FROM r.company_code THEN 'company_code' END,
           CASE WHEN s.invoice_date IS DISTINCT FROM r.invoice_date THEN 'invoice_date' END,
           CASE WHEN s.doc_status IS DISTINCT FROM r.doc_status THEN 'doc_status' END,
           CASE WHEN s.iso_currency IS DISTINCT FROM r.iso_currency THEN 'iso_currency' END,
           CASE WHEN s.net_amount IS DISTINCT FROM r.net_amount THEN 'net_amount' END,
           CASE WHEN s.vat_amount IS DISTINCT FROM r.vat_amount THEN 'vat_amount' END,
           CASE WHEN s.is_export IS DISTINCT FROM r.is_export THEN 'is_export' END,
           CASE WHEN s.memo_text IS DISTINCT FROM r.memo_text THEN 'memo_text' END)
       END AS differing_columns,
       s.net_amount AS source_net, r.net_amount AS replica_net
FROM renamed_invoices s FULL JOIN replica r ON r.invoice_id = s.invoice_id
WHERE differing_columns IS DISTINCT FROM ''
