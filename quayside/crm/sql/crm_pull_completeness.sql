WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM crm_pages
), kept AS (
    SELECT page_id, page_no AS kept_no, (document ->> 'totalSize')::BIGINT AS announced,
           coalesce((document -> 'done')::VARCHAR = 'true', false) AS done,
           json_array_length(document, '$.records') AS records
    FROM parsed
    WHERE json_type(document, '$.totalSize') IN ('BIGINT', 'UBIGINT')
    QUALIFY page_id = max(page_id) OVER (PARTITION BY pull_id, page_no)
)
SELECT pull_id, count(*) AS fetched_pages, count(kept_no) AS kept_pages,
       coalesce(sum(records), 0)::BIGINT AS record_count, arg_max(announced, kept_no) AS total_size,
       coalesce(min(kept_no) = 1 AND max(kept_no) = kept_pages AND arg_max(done, kept_no)
                AND record_count = total_size, false) AS is_complete
FROM crm_pages LEFT JOIN kept USING (page_id)
GROUP BY pull_id
