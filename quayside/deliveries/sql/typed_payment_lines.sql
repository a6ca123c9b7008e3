-- The payment lines with their three typed values, each null unless its field fits.
-- uses: payment_lines
SELECT *, CASE WHEN regexp_full_match(fields[1], '[0-9]{1,18}') THEN fields[1]::BIGINT END AS payment_id,
       CASE WHEN regexp_full_match(fields[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND fields[3] >= '0001'
            THEN try_cast(fields[3] AS DATE) END AS paid_on,
       CASE WHEN regexp_full_match(fields[4], '-?[0-9]{1,16}(\.[0-9]{1,2})?')
            THEN fields[4]::DECIMAL(18, 2) END AS amount_paid,
       CASE WHEN fields[1] IS NOT NULL AND payment_id IS NULL THEN 'PaymentID'
            WHEN fields[3] IS NOT NULL AND paid_on IS NULL THEN 'PaidOn'
            WHEN fields[4] IS NOT NULL AND amount_paid IS NULL THEN 'AmountPaid'
       END AS first_misfit
FROM payment_lines
