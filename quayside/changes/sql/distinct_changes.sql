-- Every change once.
-- uses: renamed_changes
SELECT DISTINCT * FROM renamed_changes AS changes(change_seq, change_oper, changed_at)
