SELECT table_name, row_number() OVER (ORDER BY avg(duration_seconds) DESC NULLS LAST, table_name) AS slow_rank,
       avg(duration_seconds) AS avg_duration, avg(rows_copied) AS avg_rows,
       avg(throughput_mbps) AS avg_throughput, count(*) AS copies
FROM copy_log
WHERE status = 'Success' AND created_at >= TIMESTAMP '2025-12-11 18:30:00'
GROUP BY table_name
QUALIFY slow_rank <= 10
