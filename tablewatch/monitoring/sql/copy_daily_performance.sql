SELECT created_at::DATE AS log_date, count(*) AS copies, count(DISTINCT run_id) AS runs,
       count(DISTINCT table_name) AS tables_copied, sum(rows_copied) AS total_rows, sum(data_written_mb) AS total_mb,
       avg(duration_seconds) AS avg_duration, avg(throughput_mbps) AS avg_throughput,
       count(*) FILTER (status = 'Success') AS succeeded, count(*) FILTER (status = 'Failed') AS failed,
       ((20000 * succeeded + copies) // (2 * copies)) * 0.01 AS success_pct
FROM copy_log
WHERE created_at >= TIMESTAMP '2025-11-18 18:30:00'
GROUP BY log_date
