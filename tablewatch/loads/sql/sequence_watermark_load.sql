SELECT * EXCLUDE (row_version, is_deleted),
       (SELECT max(rec_id) FROM ledger_lines WHERE valid_to IS NULL) AS old_mark,
       (SELECT max(rec_id) FROM ledger_export) AS new_mark
FROM ledger_export
WHERE rec_id IS NOT NULL
  AND rec_id > ALL (SELECT max(rec_id) FROM ledger_lines WHERE valid_to IS NULL HAVING count(*) > 0)
QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY row_version DESC) = 1
