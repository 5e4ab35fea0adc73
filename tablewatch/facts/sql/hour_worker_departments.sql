WITH master AS (SELECT * FROM master_data WHERE valid_to IS NULL),
people AS (
    SELECT r.rec_id AS resource_id, w.personnel_number
    FROM master r JOIN master w ON w.record_type = 'worker' AND w.rec_id = r.worker_id
    WHERE r.record_type = 'resource' AND r.ref_table = 11989
),
periods AS (
    SELECT DISTINCT w.personnel_number, d.department AS worker_department,
           timezone('Europe/Warsaw', timezone('UTC', e.from_utc))::DATE AS period_from,
           timezone('Europe/Warsaw', timezone('UTC', e.to_utc))::DATE AS period_to
    FROM master e
    JOIN master w ON w.record_type = 'worker' AND w.rec_id = e.worker_id
    JOIN master d ON d.record_type = 'dimension' AND d.rec_id = e.dimension_id
    WHERE e.record_type = 'employment'
)
SELECT h.rec_id, h.trans_date, h.qty, w.personnel_number, p.worker_department, p.period_from, p.period_to
FROM hour_trans h
LEFT JOIN people w ON w.resource_id = h.resource_id
LEFT JOIN periods p ON p.personnel_number = w.personnel_number AND h.trans_date BETWEEN p.period_from AND p.period_to
WHERE h.valid_to IS NULL
