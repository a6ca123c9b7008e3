-- uses: opportunity_records
SELECT * EXCLUDE (page_id, place), 'salesforce' AS source_system, unnest([1, 2]) AS load_no
FROM opportunity_records
