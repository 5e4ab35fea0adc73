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
)
SELECT c.table_id, c.source_table, count(r.cells) AS target_rows, count(DISTINCT r.cells ->> 'rec_id') AS target_keys,
       max(try_cast(r.cells ->> c.watermark_column AS TIMESTAMP)) FILTER
      (c.watermark_column = 'modified_at'
       OR (c.watermark_column IN ('valid_from', 'valid_to') AND c.source_table <> 'ledger_export')
       OR (c.watermark_column = 'created_at' AND c.source_table = 'journal_entries')
       OR (c.watermark_column IN ('from_utc', 'to_utc') AND c.source_table = 'master_data')) AS watermark_value,
       'Initial Load Complete' AS load_status, TIMESTAMP '2025-12-18 18:30:00' AS last_load_at
FROM table_config c
LEFT JOIN records r ON r.source_table = c.source_table AND r.valid_to IS NULL
WHERE c.source_schema = 'erp'
  AND c.source_table IN ('ledger_lines', 'journal_entries', 'vendor_vouchers', 'tax_records',
                         'hour_trans', 'hour_details', 'master_data')
GROUP BY c.table_id, c.source_table
