-- The newest version of each account, unless it is deleted.
-- uses: account_records
SELECT * FROM account_records
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY system_modstamp DESC NULLS LAST, page_id DESC, place DESC) = 1
    AND is_deleted IS NOT TRUE
