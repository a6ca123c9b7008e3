-- uses: current_plan_lines
SELECT *, 'sharepoint' AS source_system, true AS has_ts FROM current_plan_lines
