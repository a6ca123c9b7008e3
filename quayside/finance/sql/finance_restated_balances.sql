-- uses: trial_balance_cells
SELECT * EXCLUDE (iso_currency, fetched_at), count(DISTINCT payload_id) OVER slice AS pull_count
FROM trial_balance_cells
WINDOW slice AS (PARTITION BY entity_code, scenario, time_period)
QUALIFY rank() OVER (slice ORDER BY fetched_at DESC, payload_id DESC) = 1
