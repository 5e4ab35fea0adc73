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
),
layouts AS (
    SELECT table_name AS source_table, list(column_name) AS names FROM information_schema.columns
    WHERE table_name IN ('ledger_lines', 'journal_entries', 'vendor_vouchers', 'tax_records',
                         'hour_trans', 'hour_details', 'master_data')
    GROUP BY table_name
),
config AS (
    SELECT *, coalesce(watermark_value, TIMESTAMP '1900-01-01') AS old_mark,
           [trim(part) FOR part IN string_split(key_columns, ',')] AS key_names
    FROM table_config LEFT JOIN layouts USING (source_table) WHERE source_schema = 'erp'
),
keyed AS (
    SELECT table_id, old_mark, valid_from, valid_to, try_cast(cells ->> watermark_column AS TIMESTAMP) AS stamp,
           [json_extract_string(cells, part) FOR part IN key_names] AS parts,
           if(list_count(parts) = len(parts), parts, NULL) AS row_key
    FROM config JOIN records USING (source_table)
),
target AS (SELECT * FROM keyed WHERE valid_from <= old_mark AND (valid_to IS NULL OR valid_to > old_mark)),
slices AS (
    SELECT table_id, count(*) AS staged, max(stamp) AS new_mark, count(row_key) > count(DISTINCT row_key) AS repeats,
           count(*) FILTER (t.row_key IS NULL) AS inserted
    FROM keyed LEFT JOIN (SELECT DISTINCT table_id, row_key FROM target) t USING (table_id, row_key)
    WHERE valid_to IS NULL AND stamp > old_mark
    GROUP BY table_id
)
SELECT c.table_id, source_table,
       CASE WHEN NOT is_active THEN 'skipped'
            WHEN list_contains(names, watermark_column) IS NOT TRUE THEN 'failed'
            WHEN staged IS NULL THEN 'skipped'
            WHEN repeats OR NOT list_has_all(names, key_names) THEN 'failed' ELSE 'loaded' END AS outcome,
       CASE outcome WHEN 'loaded' THEN 'Success' WHEN 'failed' THEN 'Failed' ELSE load_status END AS load_status,
       if(outcome = 'loaded', new_mark, watermark_value) AS watermark_value,
       if(outcome = 'skipped', last_load_at, TIMESTAMP '2025-12-18 18:30:00') AS last_load_at,
       if(outcome = 'loaded', staged, rows_loaded) AS rows_loaded,
       if(names IS NULL, NULL, coalesce(held, 0) + if(outcome = 'loaded', inserted, 0)) AS target_rows
FROM config c
LEFT JOIN slices USING (table_id)
LEFT JOIN (SELECT table_id, count(*) AS held FROM target GROUP BY table_id) USING (table_id)
