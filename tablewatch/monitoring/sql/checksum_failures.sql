SELECT check_id, table_name, column_name, source_sum, bronze_sum, difference,
       try_cast(100 * difference / nullif(source_sum, 0) AS DECIMAL(10, 4)) AS difference_pct,
       checked_at, date_diff('hour', checked_at, TIMESTAMP '2025-12-18 18:30:00') AS hours_ago
FROM validation_log
WHERE check_type = 'checksum' AND NOT is_match AND checked_at >= TIMESTAMP '2025-12-11 18:30:00'
