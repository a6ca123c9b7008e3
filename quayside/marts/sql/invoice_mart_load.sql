-- Members are numbered by the run in which they are first named, and within it by id.
WITH mentions AS (
    SELECT CustomerID, (ModifiedAt >= '2025-02-01') IS TRUE AS is_later, true AS is_customer FROM erp_customers
    UNION ALL
    SELECT CustomerID, (ModifiedAt >= '2025-02-01') IS TRUE, false FROM erp_invoices WHERE CustomerID IS NOT NULL
), members AS (
    SELECT CustomerID AS customer_id, row_number() OVER (ORDER BY min(is_later), CustomerID) AS customer_key,
           CASE WHEN NOT bool_or(is_customer) THEN 'placeholder'
                WHEN min(is_later) < min(is_later) FILTER (is_customer) THEN 'late'
                ELSE 'known' END AS member_state
    FROM mentions
    GROUP BY CustomerID
    UNION ALL
    SELECT NULL, 0, 'none'
)
SELECT customer_id, customer_key, member_state, CustomerNo AS customer_no, CountryISO AS country_iso,
       count(InvoiceID) AS invoice_count, sum(NetAmount) AS net_total
FROM members
LEFT JOIN erp_customers c ON c.CustomerID = customer_id
LEFT JOIN erp_invoices i ON i.CustomerID IS NOT DISTINCT FROM customer_id
GROUP BY ALL
