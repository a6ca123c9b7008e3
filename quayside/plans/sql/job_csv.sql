-- uses: payment_lines
SELECT fields[1] AS payment_id, fields[2] AS invoice_no, fields[3] AS paid_on, fields[4] AS amount_paid,
       fields[5] AS iso_currency, fields[6] AS payer_name, fields[7] AS remit_text,
       'csv' AS source_system, true AS has_ts
FROM payment_lines
