-- uses: typed_payment_lines
SELECT payment_id, fields[2] AS invoice_no, paid_on, amount_paid, fields[5] AS iso_currency,
       fields[6] AS payer_name, fields[7] AS remit_text, 'csv' AS source_system, true AS has_ts
FROM typed_payment_lines
