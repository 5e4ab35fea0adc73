SELECT hour(created_at) AS hour_of_day, count(*) AS copies,
       avg(duration_seconds) AS avg_duration, avg(throughput_mbps) AS avg_throughput
FROM copy_log
WHERE created_at >= TIMESTAMP '2025-12-11 18:30:00'
GROUP BY ALL
