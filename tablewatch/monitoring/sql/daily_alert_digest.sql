WITH incidents (alert_type, table_name, happened, run_id) AS (
    SELECT 'copy_failed', table_name, created_at, run_id FROM copy_log WHERE status = 'Failed'
    UNION ALL
    SELECT 'rowcount_failed', table_name, checked_at, run_id FROM validation_log
    WHERE check_type = 'rowcount' AND status IN ('Fail', 'Error')
    UNION ALL
    SELECT 'checksum_failed', table_name, checked_at, run_id FROM validation_log
    WHERE check_type = 'checksum' AND NOT is_match
    UNION ALL
    SELECT 'load_failed', source_table, last_load_at, NULL FROM table_config WHERE load_status = 'Failed'
)
SELECT alert_type, table_name, count(*) AS incidents, min(happened) AS first_at, max(happened) AS last_at,
       first(run_id ORDER BY happened DESC, run_id DESC) AS last_run_id
FROM incidents
WHERE happened >= TIMESTAMP '2025-12-17 18:30:00'
GROUP BY ALL
