-- uses: current_accounts
WITH RECURSIVE resolved AS (
    SELECT id, id AS root_id, 0 AS depth, if(parent_id IS NULL, 'ok', 'dangling') AS link_state
    FROM current_accounts a
    WHERE NOT EXISTS (SELECT 1 FROM current_accounts p WHERE p.id = a.parent_id)
    UNION ALL
    SELECT a.id, r.root_id, r.depth + 1, r.link_state FROM resolved r JOIN current_accounts a ON a.parent_id = r.id
)
SELECT id, root_id, depth, coalesce(link_state, 'ring') AS link_state
FROM current_accounts LEFT JOIN resolved USING (id)
