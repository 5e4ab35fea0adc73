WITH marks (old_mark) AS (VALUES (TIMESTAMP '2025-12-15'), (TIMESTAMP '2025-12-01'), (TIMESTAMP '1900-01-01')),
target AS (SELECT rec_id FROM ledger_lines WHERE valid_to IS NULL),
slices AS (
    SELECT old_mark, rec_id, rec_id IS NOT NULL AND count(*) OVER (PARTITION BY old_mark, rec_id) > 1 AS refused
    FROM marks JOIN ledger_export ON modified_at > old_mark
),
counted AS (
    SELECT m.old_mark,
           (SELECT count(*) FROM slices s WHERE s.old_mark = m.old_mark) AS slice_rows,
           (SELECT count(*) FROM slices s WHERE s.old_mark = m.old_mark AND refused) AS rejected,
           (SELECT count(*) FROM slices s ANTI JOIN target USING (rec_id)
            WHERE s.old_mark = m.old_mark AND NOT refused) AS inserted,
           (SELECT count(*) FROM slices s JOIN target USING (rec_id)
            WHERE s.old_mark = m.old_mark AND NOT refused) AS updated
    FROM marks m
)
SELECT *, (SELECT count(*) FROM target) - updated AS kept FROM counted
