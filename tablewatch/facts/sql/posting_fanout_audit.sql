WITH lines AS (SELECT *, row_number() OVER () AS line_number FROM ledger_lines WHERE valid_to IS NULL),
links AS (SELECT * FROM vendor_vouchers WHERE record_type = 'link' AND starts_with(voucher, 'K-')),
dimensions AS (SELECT *, row_number() OVER () AS dimension_number FROM master_data WHERE record_type = 'dimension')
SELECT l.rec_id, l.entry_id, l.dimension_id, l.amount,
       count(*) FILTER (coalesce(e.valid_to, d.valid_to, k.valid_to, o.valid_to) IS NULL) AS fact_rows,
       CASE WHEN bool_and(e.valid_to IS NOT NULL) THEN 'entry_deleted'
            WHEN bool_and(d.valid_to IS NOT NULL) THEN 'dimension_deleted'
            WHEN fact_rows = 0 THEN 'voucher_link_deleted'
            WHEN fact_rows > count(DISTINCT d.dimension_number) FILTER (d.valid_to IS NULL)
            THEN 'several_entries_or_vouchers' ELSE 'several_dimensions' END AS cause,
       l.amount::DECIMAL(38, 2) * (fact_rows - 1) AS excess_amount
FROM lines l
LEFT JOIN journal_entries e ON e.rec_id = l.entry_id
LEFT JOIN dimensions d ON d.rec_id = l.dimension_id
LEFT JOIN links k ON k.voucher = e.voucher AND k.company = e.company
LEFT JOIN links o ON o.voucher_group = k.voucher_group AND o.company = k.company AND o.rec_version = 1
GROUP BY l.line_number, l.rec_id, l.entry_id, l.dimension_id, l.amount
HAVING fact_rows <> 1
