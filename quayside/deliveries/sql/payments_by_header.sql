-- The payment lines with their fields found by each file's own header.
-- uses: payment_lines
SELECT file_path, fields[list_position(header, 'paymentid')] AS payment_id,
       fields[list_position(header, 'invoiceno')] AS invoice_no,
       fields[list_position(header, 'paidon')] AS paid_on,
       fields[list_position(header, 'amountpaid')] AS amount_paid,
       fields[list_position(header, 'isocurrency')] AS iso_currency,
       fields[list_position(header, 'payername')] AS payer_name,
       fields[list_position(header, 'remittext')] AS remit_text,
       fields[list_position(header, 'bankref')] AS bank_ref, modified_at, line_no
FROM payment_lines
