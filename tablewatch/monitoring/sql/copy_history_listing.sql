SELECT log_id, row_number() OVER (ORDER BY created_at DESC, log_id) AS list_position,
       table_name, rows_copied, data_written_mb, throughput_mbps, status, created_at
FROM copy_log
