SELECT table_id, source_table, load_status, is_active, load_priority, watermark_value, last_load_at, rows_loaded,
       date_diff('minute', last_load_at, TIMESTAMP '2025-12-18 18:30:00') AS minutes_since,
       date_diff('hour', last_load_at, TIMESTAMP '2025-12-18 18:30:00') AS hours_since,
       CASE WHEN last_load_at IS NULL THEN 'Never loaded' WHEN hours_since < 1 THEN 'Fresh'
            WHEN hours_since < 4 THEN 'Recent' WHEN hours_since < 24 THEN 'Stale' ELSE 'Very Stale' END AS freshness,
       strftime(last_load_at, '%Y-%m-%d %H:%M:%S') AS last_load_text, format('{:,}', rows_loaded) AS rows_text
FROM table_config
