-- The data lines of the credit change files, by position.
-- uses: plain_csv_lines
SELECT fields[1] AS header__change_seq, fields[2] AS header__change_oper, fields[3] AS header__timestamp,
       fields[4] AS customer_no, fields[5] AS credit_rating, fields[6] AS credit_limit_usd
FROM plain_csv_lines
WHERE folder = 'credit_changes' AND NOT is_header
