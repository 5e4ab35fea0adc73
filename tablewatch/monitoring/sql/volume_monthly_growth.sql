WITH months AS (
    SELECT table_name, date_trunc('month', created_at)::DATE AS month_start, count(*) AS copies,
           sum(rows_copied) AS total_rows, sum(data_written_mb) AS total_mb
    FROM copy_log WHERE status = 'Success' GROUP BY ALL
)
SELECT m.*, p.total_rows AS previous_rows, 100 * (m.total_rows - p.total_rows) / nullif(p.total_rows, 0) AS growth_pct
FROM months m
LEFT JOIN months p ON p.table_name = m.table_name AND p.month_start = m.month_start - INTERVAL 1 MONTH
