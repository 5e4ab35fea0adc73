-- The registry names tables and columns, so every row is turned into JSON and its cells are found by name.
WITH records (source_table, valid_from, valid_to, cells) AS (
    SELECT 'ledger_lines', valid_from, valid_to, to_json(t) FROM ledger_lines t
    UNION ALL
    SELECT 'journal_entries', valid_from, valid_to, to_json(t) FROM journal_entries t
    UNION ALL
    SELECT 'vendor_vouchers', valid_from, valid_to, to_json(t) FROM vendor_vouchers t
    UNION ALL
    SELECT 'tax_records', valid_from, valid_to, to_json(t) FROM tax_records t
    UNION ALL
    SELECT 'hour_trans', valid_from, valid_to, to_json(t) FROM hour_trans t
    UNION ALL
    SELECT 'hour_details', valid_from, valid_to, to_json(t) FROM hour_details t
    UNION ALL
    SELECT 'master_data', valid_from, valid_to, to_json(t) FROM master_data t
    UNION ALL
    SELECT 'ledger_export', NULL, NULL, to_json(t) FROM ledger_export t
),
stamps AS (
    SELECT c.table_id, c.source_table, coalesce(c.watermark_value, TIMESTAMP '1900-01-01') AS old_mark,
           try_cast(r.cells ->> c.watermark_column AS TIMESTAMP) AS stamp, r.cells IS NOT NULL AS is_row
    FROM table_config c
    LEFT JOIN records r ON r.source_table = c.source_table AND r.valid_to IS NULL
    WHERE c.source_table IN ('ledger_lines', 'journal_entries', 'vendor_vouchers', 'tax_records',
                             'hour_trans', 'hour_details', 'master_data', 'ledger_export') AND
      (c.watermark_column = 'modified_at'
       OR (c.watermark_column IN ('valid_from', 'valid_to') AND c.source_table <> 'ledger_export')
       OR (c.watermark_column = 'created_at' AND c.source_table = 'journal_entries')
       OR (c.watermark_column IN ('from_utc', 'to_utc') AND c.source_table = 'master_data'))
)
SELECT table_id, source_table, old_mark, coalesce(max(stamp), TIMESTAMP '1900-01-01') AS source_max,
       CASE WHEN source_max > old_mark THEN 'changed' WHEN source_max = old_mark THEN 'unchanged'
            ELSE 'ahead' END AS state,
       if(state = 'ahead', TIMESTAMP '2025-12-11 18:30:00', old_mark) AS next_mark,
       if(state = 'ahead', count(*) FILTER (stamp > TIMESTAMP '2025-12-11 18:30:00'),
          count(*) FILTER (stamp > old_mark)) AS pending_rows,
       count(*) FILTER (is_row AND stamp IS NULL) AS unstamped_rows
FROM stamps
GROUP BY table_id, source_table, old_mark
