SELECT v.check_id, c.log_id, v.table_name, c.created_at AS copied_at, v.checked_at,
       date_diff('minute', c.created_at, v.checked_at) AS lag_minutes,
       c.rows_copied, v.source_rows, v.status AS validation_status
FROM validation_log v
JOIN copy_log c ON c.run_id = v.run_id AND c.table_name = v.table_name
WHERE v.check_type = 'rowcount' AND v.checked_at >= TIMESTAMP '2025-12-11 18:30:00'
