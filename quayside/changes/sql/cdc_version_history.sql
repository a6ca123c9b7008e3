-- uses: distinct_changes
SELECT invoice_id, (count(*) FILTER (change_oper <> 'D') OVER history)::INTEGER AS version_no, change_seq,
       changed_at AS valid_from, lead(changed_at) OVER history AS valid_to,
       lead(change_seq) OVER history IS NULL AS is_current, customer_id, doc_status, net_amount
FROM distinct_changes
WINDOW history AS (PARTITION BY invoice_id ORDER BY change_seq)
QUALIFY change_oper <> 'D'
