SELECT created_at::DATE AS log_date, avg(throughput_mbps) AS avg_throughput,
       avg(avg(throughput_mbps)) OVER (ORDER BY created_at::DATE ROWS 6 PRECEDING) AS moving_avg
FROM copy_log
WHERE created_at >= TIMESTAMP '2025-11-18 18:30:00'
GROUP BY created_at::DATE
