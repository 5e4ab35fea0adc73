SELECT job_name, run_id, count(*) AS copies, sum(rows_copied) AS total_rows, sum(data_written_mb) AS total_mb,
       avg(throughput_mbps) AS avg_throughput, max(created_at) AS logged_at,
       count(*) FILTER (status = 'Success') AS succeeded, count(*) FILTER (status = 'Failed') AS failed
FROM copy_log
WHERE created_at = (SELECT max(created_at) FROM copy_log)
GROUP BY job_name, run_id
