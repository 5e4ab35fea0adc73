SELECT table_name, count(*) AS checks, count(*) FILTER (status = 'Fail') AS failures,
       ((20000 * failures + checks) // (2 * checks)) * 0.01 AS failure_pct,
       avg(mismatch_count) AS avg_mismatch, max(checked_at) AS last_checked_at
FROM validation_log
WHERE check_type = 'rowcount' AND checked_at >= TIMESTAMP '2025-11-18 18:30:00'
GROUP BY table_name
HAVING failures > 0
