WITH loads AS (
    SELECT *, avg(rows_copied) OVER (PARTITION BY table_name) AS usual
    FROM copy_log WHERE status = 'Success' AND load_type = 'Incremental' AND rows_copied IS NOT NULL
)
SELECT table_name, isodow(created_at) AS day_of_week, count(*) AS copies, avg(rows_copied) AS avg_rows,
       avg(rows_copied) / nullif(any_value(usual), 0) AS seasonal_index
FROM loads
GROUP BY ALL
