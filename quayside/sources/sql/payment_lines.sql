-- The data lines of the payment files.
-- uses: plain_csv_lines
SELECT * FROM plain_csv_lines WHERE folder = 'payments' AND NOT is_header
