WITH postings AS (
    SELECT DISTINCT trans_id, company, voucher, posting_type, ledger_date, dimension_id
    FROM hour_details
    WHERE valid_to IS NULL AND record_type = 'posting' AND trans_type = 2
      AND posting_type IN (121, 123, 134) AND ledger_origin NOT IN (57, 58)
),
details AS (SELECT * FROM hour_details WHERE valid_to IS NULL),
counted AS (
    SELECT h.rec_id, h.trans_id, h.company, h.project_id, h.qty,
           (SELECT count(*) FROM details d
            WHERE d.record_type = 'cost' AND d.trans_id = h.trans_id AND d.company = h.company) AS cost_rows,
           (SELECT count(*) FROM details d
            WHERE d.record_type = 'sale' AND d.trans_id = h.trans_id AND d.company = h.company) AS sale_rows,
           (SELECT count(*) FROM postings p
            WHERE p.trans_id = h.trans_id AND p.company = h.company AND p.voucher = h.voucher) AS posting_rows
    FROM hour_trans h
    WHERE h.valid_to IS NULL AND h.project_id NOT IN ('P000001', 'P999998')
)
SELECT *, greatest(cost_rows, 1) * greatest(sale_rows, 1) * greatest(posting_rows, 1) AS factor,
       qty::DECIMAL(38, 2) * (factor - 1) AS excess_hours
FROM counted
WHERE factor > 1
