-- A figure that lies on a half may print as either neighbour, so value_text is left out here.
SELECT run_id, 'Run Summary' AS section, job_name AS metric, NULL::DOUBLE AS value_number
FROM copy_log GROUP BY run_id, job_name
UNION ALL
SELECT run_id, 'Execution Metrics', 'Total Tables', count(*) FROM copy_log GROUP BY run_id
UNION ALL
SELECT run_id, 'Execution Metrics', 'Total Rows Copied', sum(rows_copied) FROM copy_log GROUP BY run_id
UNION ALL
SELECT run_id, 'Execution Metrics', 'Total Data Written (MB)', sum(data_written_mb) FROM copy_log GROUP BY run_id
UNION ALL
SELECT run_id, 'Performance', 'Avg Throughput (MB/s)', avg(throughput_mbps) FROM copy_log GROUP BY run_id
