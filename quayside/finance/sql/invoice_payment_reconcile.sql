-- uses: payments_by_header
WITH payments AS (
    SELECT upper(trim(invoice_no, ' ')) AS number, try_cast(amount_paid AS DECIMAL(18, 2)) AS amount
    FROM payments_by_header
    WHERE payment_id IS NOT NULL AND regexp_full_match(amount_paid, '-?[0-9]{1,16}(\.[0-9]{1,2})?')
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY modified_at DESC, file_path DESC, line_no DESC) = 1
)
SELECT InvoiceID AS invoice_id, coalesce(NetAmount, 0)::DECIMAL(38, 2) + coalesce(VATAmount, 0) AS gross_amount,
       count(amount) AS payment_count, coalesce(sum(amount), 0) AS paid_total,
       CASE WHEN payment_count = 0 THEN 'unpaid' WHEN paid_total < gross_amount THEN 'underpaid'
            WHEN paid_total = gross_amount THEN 'settled' ELSE 'overpaid' END AS settlement
FROM erp_invoices LEFT JOIN payments ON number = upper(trim(InvoiceNo, ' '))
GROUP BY InvoiceID, NetAmount, VATAmount
