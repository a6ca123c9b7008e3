-- uses: normalize_columns
SELECT * REPLACE ('qlik_replicate' AS source_system), true AS is_restamped FROM normalize_columns
