-- uses: distinct_changes
SELECT * EXCLUDE (change_seq, change_oper, changed_at, landed_at),
       change_seq AS last_change_seq, changed_at AS last_changed_at
FROM distinct_changes
QUALIFY change_seq = max(change_seq) OVER (PARTITION BY invoice_id) AND change_oper <> 'D'
