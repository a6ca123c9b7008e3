-- uses: credit_change_lines
SELECT *, 'qlik_replicate' AS source_system, true AS has_ts FROM credit_change_lines
