SELECT table_name, count(*) AS checks, avg(source_rows) AS avg_source_rows, avg(bronze_rows) AS avg_bronze_rows,
       avg(mismatch_count) AS avg_mismatch,
       ((20000 * count(*) FILTER (is_match) + checks) // (2 * checks)) * 0.01 AS completeness_pct
FROM validation_log
WHERE check_type = 'rowcount' AND checked_at >= TIMESTAMP '2025-11-18 18:30:00'
GROUP BY table_name
