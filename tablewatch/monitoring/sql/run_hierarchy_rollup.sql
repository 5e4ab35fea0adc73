WITH RECURSIVE starts AS (
    SELECT DISTINCT parent_run_id, run_id FROM activity_events WHERE activity_type = 'Run' AND run_id IS NOT NULL
),
runs AS (SELECT run_id FROM starts UNION SELECT parent_run_id FROM starts WHERE parent_run_id IS NOT NULL),
below (top, run_id, hops) USING KEY (top, run_id) AS (
    SELECT run_id, run_id, 0 FROM runs
    UNION ALL
    SELECT DISTINCT b.top, s.run_id, b.hops + 1
    FROM below b JOIN starts s ON s.parent_run_id = b.run_id
    WHERE NOT EXISTS (FROM recurring.below seen WHERE seen.top = b.top AND seen.run_id = s.run_id)
)
SELECT b.top AS run_id, b.top NOT IN (SELECT run_id FROM starts WHERE parent_run_id <> run_id) AS is_root,
       count(DISTINCT b.run_id) - 1 AS descendants, max(b.hops) AS depth_below, count(c.log_id) AS copies,
       count(*) FILTER (c.status = 'Failed') AS failed_copies, coalesce(sum(c.rows_copied), 0) AS total_rows,
       coalesce(sum(c.duration_seconds), 0) AS total_seconds
FROM below b
LEFT JOIN copy_log c ON c.run_id = b.run_id
GROUP BY b.top
