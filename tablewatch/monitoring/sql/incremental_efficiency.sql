WITH kinds AS (
    SELECT table_name, load_type, count(*) AS loads, avg(rows_copied) AS mean_rows,
           avg(data_written_mb) AS mean_mb, avg(duration_seconds) AS mean_time
    FROM copy_log WHERE status = 'Success' GROUP BY ALL
)
SELECT table_name, coalesce(f.loads, 0) AS full_loads, coalesce(i.loads, 0) AS incremental_loads,
       f.mean_rows AS full_avg_rows, i.mean_rows AS incremental_avg_rows,
       100 * (1 - i.mean_rows / nullif(f.mean_rows, 0)) AS rows_saved_pct,
       100 * (1 - i.mean_mb / nullif(f.mean_mb, 0)) AS mb_saved_pct,
       100 * (1 - i.mean_time / nullif(f.mean_time, 0)) AS time_saved_pct
FROM (FROM kinds WHERE load_type = 'Full') f
FULL JOIN (FROM kinds WHERE load_type = 'Incremental') i USING (table_name)
