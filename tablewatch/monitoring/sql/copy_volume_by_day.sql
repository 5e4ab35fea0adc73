SELECT created_at::DATE AS log_date, table_name, avg(rows_copied) AS avg_rows, avg(data_written_mb) AS avg_mb
FROM copy_log
WHERE status = 'Success' AND created_at >= TIMESTAMP '2025-11-18 18:30:00'
GROUP BY ALL
