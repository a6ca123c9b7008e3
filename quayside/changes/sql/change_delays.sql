-- Every change with the whole seconds from its commit to its landing.
-- uses: distinct_changes
SELECT change_oper, changed_at,
       date_diff('second', date_trunc('second', changed_at), date_trunc('second', landed_at)) AS delay
FROM distinct_changes
