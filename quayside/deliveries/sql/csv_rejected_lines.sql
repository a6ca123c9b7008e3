-- uses: typed_payment_lines
WITH checked AS (
    SELECT *, ['PaymentID', 'InvoiceNo', 'PaidOn', 'AmountPaid'][list_position(fields, NULL)] AS first_missing
    FROM typed_payment_lines
)
SELECT file_path, line_no,
       CASE WHEN len(fields) <> 7 THEN 'field_count' WHEN first_missing IS NOT NULL THEN 'missing'
            WHEN first_misfit IS NOT NULL THEN 'bad_value' END AS reason,
       CASE WHEN len(fields) = 7 THEN coalesce(first_missing, first_misfit) END AS source_name, raw_line
FROM checked
WHERE reason IS NOT NULL
