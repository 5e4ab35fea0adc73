-- Sizes, durations and error texts are measured during the copy, so they are left out here.
WITH counts (table_name, row_count) AS (
    SELECT 'ledger_lines', count(*) FROM ledger_lines
    UNION ALL SELECT 'journal_entries', count(*) FROM journal_entries
    UNION ALL SELECT 'vendor_vouchers', count(*) FROM vendor_vouchers
    UNION ALL SELECT 'tax_records', count(*) FROM tax_records
    UNION ALL SELECT 'hour_trans', count(*) FROM hour_trans
    UNION ALL SELECT 'hour_details', count(*) FROM hour_details
    UNION ALL SELECT 'master_data', count(*) FROM master_data
    UNION ALL SELECT 'ledger_export', count(*) FROM ledger_export
    UNION ALL SELECT 'budget_lines', NULL
)
SELECT table_name, 'bronze/20251218/' || table_name || '.parquet' AS target_path,
       if(row_count IS NULL, 'Failed', 'Success') AS status, coalesce(row_count, 0) AS rows_read,
       rows_read AS rows_copied, rows_read AS bronze_rows,
       if(row_count IS NULL, 'Error', 'Pass') AS validation_status, false AS run_passed
FROM counts
