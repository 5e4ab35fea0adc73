WITH hours AS (
    SELECT company, trans_id, rec_id, project_id, resource_id, trans_date, qty, line_property, hour_text,
           modified_at, valid_from, valid_to
    FROM hour_trans
),
target AS (
    SELECT * EXCLUDE (valid_from, valid_to) FROM hours
    WHERE valid_from <= TIMESTAMP '2025-11-15' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-11-15')
),
staged AS (
    SELECT * EXCLUDE (valid_from, valid_to) FROM hours WHERE valid_to IS NULL AND modified_at > TIMESTAMP '2025-11-15'
),
changes AS (
    SELECT * FROM staged
    WHERE NOT EXISTS (SELECT 1 FROM staged WHERE company IS NOT NULL AND trans_id IS NOT NULL
                      GROUP BY company, trans_id HAVING count(*) > 1)
)
SELECT c.*, 'updated' AS merge_action FROM target t JOIN changes c ON c.company = t.company AND c.trans_id = t.trans_id
UNION ALL
SELECT c.*, 'inserted' FROM changes c ANTI JOIN target t ON c.company = t.company AND c.trans_id = t.trans_id
UNION ALL
SELECT t.*, 'kept' FROM target t ANTI JOIN changes c ON c.company = t.company AND c.trans_id = t.trans_id
