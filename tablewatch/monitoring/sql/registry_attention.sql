SELECT table_id, source_table, load_status, last_load_at, rows_loaded, error_message,
       date_diff('hour', last_load_at, TIMESTAMP '2025-12-18 18:30:00') AS hours_since,
       (load_status = 'Failed') IS TRUE AS is_failed,
       is_active AND (hours_since > 2) IS NOT FALSE AS is_stale,
       (hours_since > 24) IS TRUE AS is_overdue,
       is_failed OR is_overdue AS fails_daily_check
FROM table_config
WHERE is_failed OR is_stale OR is_overdue
