WITH entries (log_name, entry_id, table_name, logged_at) AS (
    SELECT 'copy_log', log_id, table_name, created_at FROM copy_log
    UNION ALL
    SELECT 'validation_log', check_id, table_name, checked_at FROM validation_log
)
SELECT *, if(logged_at < TIMESTAMP '2025-09-19 18:30:00', 'archive', 'active') AS stored_in,
       if(stored_in = 'archive', '202512', NULL) AS archive_folder
FROM entries
