-- uses: trial_balance_cells
SELECT * EXCLUDE (payload_id, fetched_at), 'onestream' AS source_system, true AS has_ts FROM trial_balance_cells
