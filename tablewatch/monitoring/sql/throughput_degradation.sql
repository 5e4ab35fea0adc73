SELECT table_name, avg(throughput_mbps) FILTER (created_at >= TIMESTAMP '2025-12-15 18:30:00') AS recent_avg,
       avg(throughput_mbps) FILTER (
           created_at >= TIMESTAMP '2025-12-04 18:30:00' AND created_at < TIMESTAMP '2025-12-11 18:30:00'
       ) AS previous_avg,
       100 * (recent_avg - previous_avg) / nullif(previous_avg, 0) AS change_pct
FROM copy_log
WHERE status = 'Success'
GROUP BY table_name
HAVING recent_avg < 0.8 * previous_avg
