WITH records (control_table, cells) AS (
    SELECT 'copy_activity', to_json(t) FROM copy_log t
    UNION ALL
    SELECT check_type, to_json(t) FROM validation_log t WHERE check_type <> 'copy_activity'
),
checks (control_table, names) AS (
    VALUES ('rowcount', ['source_rows', 'bronze_rows', 'is_match', 'mismatch_count', 'status']),
           ('checksum', ['column_name', 'source_sum', 'bronze_sum', 'difference', 'is_match']),
           ('medallion', ['bronze_rows', 'silver_rows', 'gold_rows', 'bronze_silver_match', 'silver_gold_match'])
),
layouts (control_table, column_name) AS (
    SELECT 'copy_activity', column_name FROM information_schema.columns
    WHERE table_name = 'copy_log' AND column_name <> 'load_type'
    UNION ALL
    SELECT control_table, unnest(['check_id', 'run_id', 'table_name', 'checked_at'] || names) FROM checks
)
SELECT control_table, column_name,
       column_name IN ('log_id', 'check_id', 'run_id', 'table_name', 'created_at', 'checked_at') AS is_required,
       count(cells) AS row_count, count(cells) - count(cells ->> column_name) AS null_count
FROM layouts LEFT JOIN records USING (control_table)
GROUP BY ALL
