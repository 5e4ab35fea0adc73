SELECT log_id, run_id, table_name, error_message, created_at,
       date_diff('hour', created_at, TIMESTAMP '2025-12-18 18:30:00') AS hours_ago,
       created_at >= TIMESTAMP '2025-12-11 18:30:00' AS is_recent
FROM copy_log
WHERE status = 'Failed'
