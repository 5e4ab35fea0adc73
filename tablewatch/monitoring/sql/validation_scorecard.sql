WITH tallies AS (
    SELECT r.table_name, count(*) AS pairs, count(*) FILTER (r.is_match) AS complete,
           count(*) FILTER (c.is_match) AS accurate, TIMESTAMP '2025-12-18 18:30:00' - max(r.checked_at) AS age,
           CASE WHEN age <= INTERVAL 2 HOUR THEN 100 WHEN age <= INTERVAL 6 HOUR THEN 75
                WHEN age <= INTERVAL 12 HOUR THEN 50 WHEN age <= INTERVAL 24 HOUR THEN 25 ELSE 0 END AS timely,
           40 * complete + 40 * accurate + timely // 5 * pairs AS points
    FROM validation_log r
    LEFT JOIN validation_log c ON c.check_type = 'checksum' AND c.run_id = r.run_id AND c.table_name = r.table_name
    WHERE r.check_type = 'rowcount' AND r.checked_at >= TIMESTAMP '2025-12-11 18:30:00'
    GROUP BY r.table_name
)
SELECT table_name, 100 * complete / pairs AS completeness, 100 * accurate / pairs AS accuracy,
       timely::DOUBLE AS timeliness, points / pairs AS overall_score,
       CASE WHEN points >= 90 * pairs THEN '🟢 Excellent' WHEN points >= 75 * pairs THEN '🟡 Good'
            WHEN points >= 50 * pairs THEN '🟠 Fair' ELSE '🔴 Poor' END AS grade
FROM tallies
