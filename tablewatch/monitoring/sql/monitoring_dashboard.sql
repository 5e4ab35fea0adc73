WITH newest AS (SELECT * FROM copy_log ORDER BY created_at DESC, log_id DESC LIMIT 1),
run AS (SELECT * FROM copy_log WHERE run_id IN (SELECT run_id FROM newest)),
totals AS (
    SELECT run_id, sum(rows_copied) AS rows_copied, sum(data_written_mb) AS data_written_mb,
           avg(throughput_mbps) AS throughput_mbps, count(*) AS copies,
           count(*) FILTER (status = 'Success') AS succeeded, count(*) FILTER (status = 'Failed') AS failed
    FROM run GROUP BY run_id
),
panels AS (
    SELECT 'copy' AS panel, log_id AS item_id, created_at AS logged_at, * FROM run
    UNION ALL BY NAME
    SELECT 'run' AS panel, t.run_id AS item_id, n.created_at AS logged_at, n.job_name, t.*
    FROM totals t JOIN newest n ON n.run_id = t.run_id
    UNION ALL BY NAME
    SELECT check_type AS panel, check_id AS item_id, checked_at AS logged_at, * FROM validation_log
    WHERE run_id IN (SELECT run_id FROM newest) AND check_type IN ('rowcount', 'checksum')
)
SELECT panel, item_id, run_id, job_name, logged_at, table_name, column_name, status, rows_copied,
       data_written_mb, duration_seconds, throughput_mbps, copies, succeeded, failed,
       source_rows, bronze_rows, source_sum, bronze_sum, is_match
FROM panels
