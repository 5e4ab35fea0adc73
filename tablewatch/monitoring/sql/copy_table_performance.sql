SELECT table_name, count(*) AS copies, avg(rows_copied) AS avg_rows, max(rows_copied) AS max_rows,
       min(rows_copied) AS min_rows, avg(data_written_mb) AS avg_mb, avg(duration_seconds) AS avg_duration,
       avg(throughput_mbps) AS avg_throughput, max(created_at) AS last_copy_at
FROM copy_log
WHERE status = 'Success' AND created_at >= TIMESTAMP '2025-12-11 18:30:00'
GROUP BY table_name
