WITH target AS (SELECT * EXCLUDE (valid_from, valid_to), false AS is_deleted FROM ledger_lines WHERE valid_to IS NULL),
changes AS (
    SELECT * EXCLUDE (row_version) REPLACE (is_deleted IS TRUE AS is_deleted) FROM ledger_export
    WHERE modified_at > TIMESTAMP '2025-12-01' OR is_deleted
    QUALIFY row_number() OVER (
        PARTITION BY rec_id, if(rec_id IS NULL, row_version, NULL) ORDER BY row_version DESC) = 1
)
SELECT c.* FROM target t JOIN changes c ON c.rec_id = t.rec_id
UNION ALL
SELECT c.* FROM changes c ANTI JOIN target t ON c.rec_id = t.rec_id
UNION ALL
SELECT t.* FROM target t ANTI JOIN changes c ON c.rec_id = t.rec_id
