SELECT checked_at::DATE AS check_date, count(*) AS checks, count(*) FILTER (status = 'Pass') AS passed,
       count(*) FILTER (status = 'Fail') AS failed, count(*) FILTER (status = 'Error') AS errors,
       ((20000 * passed + checks) // (2 * checks)) * 0.01 AS success_pct
FROM validation_log
WHERE check_type = 'rowcount' AND checked_at >= TIMESTAMP '2025-11-18 18:30:00'
GROUP BY check_date
