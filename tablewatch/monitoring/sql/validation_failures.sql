SELECT check_id, checked_at, run_id, table_name, source_rows, bronze_rows, mismatch_count,
       try_cast(sign(mismatch_count) * sign(source_rows) * 0.01
           * ((20000 * abs(mismatch_count) + abs(source_rows)) // nullif(2 * abs(source_rows), 0))
           AS DECIMAL(5, 2)) AS mismatch_pct,
       status
FROM validation_log
WHERE check_type = 'rowcount' AND status IN ('Fail', 'Error') AND checked_at >= TIMESTAMP '2025-12-11 18:30:00'
