WITH links AS (SELECT * FROM vendor_vouchers WHERE record_type = 'link' AND starts_with(voucher, 'K-')),
trans AS (SELECT DISTINCT voucher, company FROM vendor_vouchers WHERE record_type = 'trans' AND valid_to IS NULL)
SELECT e.rec_id AS entry_id, e.voucher, e.company,
       coalesce(t.voucher, o.voucher, '-1') AS vendor_voucher,
       coalesce(t.company, o.company) AS vendor_company,
       CASE WHEN t.voucher IS NOT NULL THEN 'trans' WHEN o.voucher IS NOT NULL THEN 'group' ELSE 'none' END AS found_by
FROM journal_entries e
LEFT JOIN links k ON k.voucher = e.voucher AND k.company = e.company
LEFT JOIN links o ON o.voucher_group = k.voucher_group AND o.company = k.company AND o.rec_version = 1
LEFT JOIN trans t ON t.voucher = e.voucher AND t.company = e.company
WHERE coalesce(e.valid_to, k.valid_to, o.valid_to) IS NULL
