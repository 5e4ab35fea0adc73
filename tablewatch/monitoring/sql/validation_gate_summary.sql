SELECT run_id, check_type, count(*) AS total_checks,
       count(*) FILTER (if(check_type = 'rowcount', status = 'Pass', is_match)) AS passed,
       total_checks - passed AS failed,
       ((20000 * passed + total_checks) // (2 * total_checks)) * 0.01 AS success_pct,
       failed = 0 AS gate_passed, max(checked_at) AS last_checked_at
FROM validation_log
WHERE check_type IN ('rowcount', 'checksum')
GROUP BY run_id, check_type
