SELECT voucher, company, rec_id, modified_at, count(*) OVER (PARTITION BY voucher, company) AS candidates
FROM vendor_vouchers
WHERE valid_to IS NULL AND record_type = 'trans'
QUALIFY row_number() OVER (PARTITION BY voucher, company ORDER BY modified_at DESC NULLS LAST, rec_id DESC) = 1
