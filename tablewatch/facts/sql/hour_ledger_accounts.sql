WITH postings AS (
    SELECT DISTINCT trans_id, company, voucher, posting_type, ledger_date, dimension_id
    FROM hour_details
    WHERE valid_to IS NULL AND record_type = 'posting' AND trans_type = 2
      AND posting_type IN (121, 123, 134) AND ledger_origin NOT IN (57, 58)
)
SELECT h.rec_id, h.trans_id, h.company, h.qty, p.posting_type,
       nullif(p.ledger_date, DATE '1900-01-01') AS ledger_date, d.main_account
FROM hour_trans h
LEFT JOIN postings p ON p.trans_id = h.trans_id AND p.company = h.company AND p.voucher = h.voucher
LEFT JOIN master_data d ON d.record_type = 'dimension' AND d.valid_to IS NULL AND d.rec_id = p.dimension_id
WHERE h.valid_to IS NULL
