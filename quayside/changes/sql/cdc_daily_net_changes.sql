-- uses: distinct_changes
WITH days AS (
    SELECT *, changed_at::DATE AS change_date, count(*) OVER one_day AS change_count,
           arg_min(change_oper, change_seq) OVER one_day AS first_oper
    FROM distinct_changes
    WINDOW one_day AS (PARTITION BY invoice_id, changed_at::DATE)
    QUALIFY change_seq = max(change_seq) OVER one_day
)
SELECT invoice_id, change_date,
       CASE WHEN change_oper = 'D' THEN 'D' WHEN first_oper = 'I' THEN 'I' ELSE 'U' END AS net_oper,
       change_count, change_seq AS last_change_seq,
       if(change_oper = 'D', NULL, doc_status) AS doc_status, if(change_oper = 'D', NULL, net_amount) AS net_amount
FROM days
WHERE NOT (first_oper = 'I' AND change_oper = 'D')
