-- uses: distinct_changes
WITH states AS (
    SELECT *
    FROM (VALUES (DATE '2025-01-31'), (DATE '2025-02-28'), (DATE '2025-03-31')) AS days(as_of)
    JOIN distinct_changes ON changed_at::DATE <= as_of
    QUALIFY change_seq = max(change_seq) OVER (PARTITION BY as_of, invoice_id)
)
SELECT as_of, company_code, iso_currency, count(*) AS invoice_count, sum(net_amount) AS net_total
FROM states
WHERE change_oper <> 'D'
GROUP BY ALL
