-- uses: payments_by_header
SELECT * EXCLUDE (modified_at, line_no) FROM payments_by_header
