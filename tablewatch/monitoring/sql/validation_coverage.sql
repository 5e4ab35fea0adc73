SELECT c.table_name, max(c.created_at) AS last_copy_at, max(v.checked_at) AS last_checked_at,
       CASE WHEN last_checked_at IS NULL THEN '✗ Never Validated'
            WHEN last_checked_at < last_copy_at THEN '⚠ Validation Outdated' ELSE '✓ Up to Date' END AS coverage
FROM copy_log c
LEFT JOIN validation_log v ON v.table_name = c.table_name AND v.check_type = 'rowcount'
WHERE c.status = 'Success' AND c.created_at >= TIMESTAMP '2025-12-11 18:30:00'
GROUP BY c.table_name
