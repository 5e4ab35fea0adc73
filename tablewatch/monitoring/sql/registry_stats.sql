SELECT scope, count(table_id) AS total_tables, count(*) FILTER (is_active) AS active_tables,
       count(*) FILTER (load_status = 'Success') AS succeeded, count(*) FILTER (load_status = 'Failed') AS failed,
       count(*) FILTER (load_status = 'Not Started') AS not_started, sum(rows_loaded) AS total_rows,
       avg(rows_loaded) AS avg_rows, max(last_load_at) AS newest_load, min(last_load_at) AS oldest_load
FROM (VALUES ('all'), ('active'), ('last_24h')) scopes (scope)
LEFT JOIN table_config ON scope = 'all' OR (scope = 'active' AND is_active)
    OR (scope = 'last_24h' AND last_load_at >= TIMESTAMP '2025-12-17 18:30:00')
GROUP BY scope
