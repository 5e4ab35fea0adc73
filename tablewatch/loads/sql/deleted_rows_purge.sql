WITH live AS (
    SELECT rec_id FROM ledger_export
    QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY row_version DESC) = 1 AND is_deleted IS NOT TRUE
)
SELECT * EXCLUDE (valid_from, valid_to)
FROM ledger_lines ANTI JOIN live USING (rec_id)
WHERE valid_to IS NULL
