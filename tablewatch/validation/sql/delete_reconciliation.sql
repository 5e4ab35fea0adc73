WITH latest AS (
    SELECT * FROM ledger_export WHERE rec_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY row_version DESC) = 1
),
target AS (SELECT rec_id, count(*) AS held, sum(amount) AS amount FROM ledger_lines WHERE valid_to IS NULL GROUP BY ALL)
SELECT rec_id,
       CASE WHEN s.row_version IS NULL THEN 'hard_deleted'
            WHEN t.held > 0 AND s.is_deleted THEN 'soft_deleted'
            WHEN t.held IS NULL AND s.is_deleted IS NOT TRUE
                 AND (s.modified_at > TIMESTAMP '2025-12-01') IS NOT TRUE THEN 'never_loaded' END AS finding,
       coalesce(t.held, 0) AS target_rows, t.amount AS target_amount, s.modified_at AS source_modified_at
FROM latest s FULL JOIN target t USING (rec_id)
WHERE finding IS NOT NULL
