WITH latest AS (
    SELECT * FROM ledger_export WHERE rec_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY row_version DESC) = 1
),
records AS (SELECT * EXCLUDE (row_version, is_deleted) FROM latest WHERE is_deleted IS NOT TRUE),
opened AS (
    SELECT * FROM records
    EXCEPT
    SELECT * EXCLUDE (valid_from, valid_to) FROM ledger_lines WHERE valid_to IS NULL
)
SELECT l.* REPLACE (coalesce(l.valid_to, if(r.rec_id IS NULL, TIMESTAMP '2025-12-18 18:30:00', NULL)) AS valid_to)
FROM ledger_lines l
LEFT JOIN records r ON r.rec_id = l.rec_id
    AND (r.entry_id, r.main_account, r.dimension_id, r.ledger_account, r.posting_type, r.fin_tag, r.currency,
         r.amount, r.currency_amount, r.is_credit, r.is_correction, r.line_text, r.deep_link, r.source_entry,
         r.modified_at)
        IS NOT DISTINCT FROM
        (l.entry_id, l.main_account, l.dimension_id, l.ledger_account, l.posting_type, l.fin_tag, l.currency,
         l.amount, l.currency_amount, l.is_credit, l.is_correction, l.line_text, l.deep_link, l.source_entry,
         l.modified_at)
UNION ALL
SELECT *, TIMESTAMP '2025-12-18 18:30:00', NULL FROM opened
