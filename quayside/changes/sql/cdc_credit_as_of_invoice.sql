-- uses: distinct_changes, credit_change_lines
WITH ratings AS (
    SELECT *, try_strptime(header__timestamp, '%Y-%m-%d %H:%M:%S') AS rated_at
    FROM credit_change_lines
    WHERE header__change_seq IS NOT NULL AND header__timestamp >= '0001'
      AND regexp_full_match(header__timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
)
SELECT c.change_seq, c.invoice_id, k.CustomerNo AS customer_no,
       if(r.header__change_oper = 'D', NULL, r.credit_rating) AS credit_rating,
       if(r.header__change_oper = 'D', NULL, r.rated_at) AS rated_at
FROM distinct_changes c
LEFT JOIN erp_customers k ON k.CustomerID = c.customer_id
LEFT JOIN ratings r ON r.customer_no = k.CustomerNo AND r.rated_at <= c.changed_at
QUALIFY 1 = row_number() OVER (
    PARTITION BY c.change_seq
    ORDER BY r.rated_at DESC, r.header__change_seq DESC, r.header__change_oper DESC NULLS LAST,
             r.credit_rating DESC NULLS LAST)
