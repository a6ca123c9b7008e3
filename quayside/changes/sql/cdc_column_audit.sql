-- uses: distinct_changes
WITH texts AS (
    SELECT *, [company_code, doc_status, net_amount::VARCHAR, vat_amount::VARCHAR, memo_text] AS new_values
    FROM distinct_changes
), updates AS (
    SELECT *, lag(new_values) OVER history AS old_values
    FROM texts
    WINDOW history AS (PARTITION BY invoice_id ORDER BY change_seq)
    QUALIFY change_oper = 'U' AND lag(change_oper) OVER history <> 'D'
)
SELECT *
FROM (SELECT change_seq,
             unnest(['company_code', 'doc_status', 'net_amount', 'vat_amount', 'memo_text']) AS column_name,
             invoice_id, changed_at, unnest(old_values) AS old_value, unnest(new_values) AS new_value
      FROM updates)
WHERE old_value IS DISTINCT FROM new_value
