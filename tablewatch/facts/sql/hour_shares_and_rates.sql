WITH master AS (SELECT * FROM master_data WHERE valid_to IS NULL)
SELECT h.rec_id, h.company, h.project_id, h.trans_date, h.qty,
       coalesce(s.member_key, md5(coalesce(s.project_id, '_null_') || '-1900-01-01')) AS share_key,
       coalesce(r.member_key, md5(concat_ws('-', coalesce(r.customer_account, '_null_'),
           coalesce(r.service_type, '_null_'), coalesce(r.payment_type, '_null_'),
           coalesce(r.management_service, '_null_'), '1900-01-01'))) AS rate_key
FROM hour_trans h
LEFT JOIN master p ON p.record_type = 'project' AND p.project_id = h.project_id AND p.company = h.company
LEFT JOIN master s ON s.record_type = 'share' AND s.project_id = h.project_id
    AND h.trans_date BETWEEN s.from_date AND s.to_date
LEFT JOIN master r ON r.record_type = 'rate' AND r.customer_account = p.customer_account
    AND r.service_type = p.service_type AND r.payment_type = p.payment_type
    AND r.management_service = p.management_service AND h.trans_date BETWEEN r.from_date AND r.to_date
WHERE h.valid_to IS NULL AND h.project_id NOT IN ('P000001', 'P999998')
