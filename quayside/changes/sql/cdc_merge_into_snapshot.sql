-- uses: distinct_changes, renamed_invoices
WITH merged AS (
    SELECT * FROM distinct_changes
    WHERE changed_at >= '2025-03-01'
    QUALIFY change_seq = max(change_seq) OVER (PARTITION BY invoice_id)
)
SELECT * EXCLUDE (change_seq, change_oper, changed_at, landed_at), change_seq AS last_change_seq
FROM merged
WHERE change_oper <> 'D'
UNION ALL
SELECT * EXCLUDE (modified_at), NULL FROM renamed_invoices ANTI JOIN merged USING (invoice_id)
