WITH readings AS (
    SELECT log_id, unnest(['rows_copied', 'throughput_mbps', 'duration_seconds']) AS metric, table_name, load_type,
           unnest([rows_copied::DOUBLE, throughput_mbps, duration_seconds::DOUBLE]) AS metric_value
    FROM copy_log WHERE status = 'Success'
)
SELECT *, avg(metric_value) OVER alike AS group_mean, stddev_samp(metric_value) OVER alike AS group_stddev,
       (metric_value - group_mean) / nullif(group_stddev, 0) AS z_score
FROM readings
WINDOW alike AS (PARTITION BY table_name, load_type, metric)
QUALIFY abs(z_score) > 3 AND min(metric_value) OVER alike < max(metric_value) OVER alike
