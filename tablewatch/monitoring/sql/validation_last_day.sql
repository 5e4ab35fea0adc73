SELECT check_id, row_number() OVER (ORDER BY checked_at DESC, check_id) AS list_position,
       table_name, source_rows, bronze_rows, is_match, status, checked_at
FROM validation_log
WHERE check_type = 'rowcount' AND checked_at >= TIMESTAMP '2025-12-17 18:30:00'
