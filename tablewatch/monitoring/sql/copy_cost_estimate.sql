WITH daily AS (
    SELECT created_at::DATE AS log_date, table_name, count(*) AS copies,
           sum(coalesce(duration_seconds, 0)) AS total_seconds
    FROM copy_log GROUP BY ALL
)
SELECT *, total_seconds / 360 AS cost_units,
       100 * total_seconds / nullif(sum(total_seconds) OVER (PARTITION BY log_date), 0) AS day_share_pct,
       sum(total_seconds) OVER (PARTITION BY table_name ORDER BY log_date) / 360 AS cumulative_units
FROM daily
