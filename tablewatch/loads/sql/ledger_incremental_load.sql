WITH target AS (SELECT * EXCLUDE (valid_from, valid_to) FROM ledger_lines WHERE valid_to IS NULL),
changes AS (
    SELECT * EXCLUDE (row_version, is_deleted) FROM ledger_export
    WHERE modified_at > (SELECT coalesce(max(watermark_value), TIMESTAMP '1900-01-01') FROM table_config
                         WHERE source_schema = 'lake' AND source_table = 'ledger_export')
    QUALIFY rec_id IS NULL OR count(*) OVER (PARTITION BY rec_id) = 1
)
SELECT c.*, 'updated' AS merge_action FROM target t JOIN changes c ON c.rec_id = t.rec_id
UNION ALL
SELECT c.*, 'inserted' FROM changes c ANTI JOIN target t ON c.rec_id = t.rec_id
UNION ALL
SELECT t.*, 'kept' FROM target t ANTI JOIN changes c ON c.rec_id = t.rec_id
