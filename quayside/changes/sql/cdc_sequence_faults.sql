-- uses: distinct_changes
SELECT change_seq, invoice_id, change_oper, lag(change_seq) OVER history AS previous_seq,
       CASE WHEN row_number() OVER history = 1 AND change_oper <> 'I' THEN 'no_insert'
            WHEN change_oper = 'I' AND lag(change_oper) OVER history <> 'D' THEN 'double_insert'
            WHEN change_oper <> 'I' AND lag(change_oper) OVER history = 'D' THEN 'after_delete'
       END AS fault
FROM distinct_changes
WINDOW history AS (PARTITION BY invoice_id ORDER BY change_seq)
QUALIFY fault IS NOT NULL
