WITH master AS (SELECT * FROM master_data WHERE valid_to IS NULL),
people AS (
    SELECT r.rec_id AS resource_id, w.personnel_number
    FROM master r JOIN master w ON w.record_type = 'worker' AND w.rec_id = r.worker_id
    WHERE r.record_type = 'resource' AND r.ref_table = 11989
),
periods AS (
    SELECT DISTINCT w.personnel_number, d.department AS worker_department,
           timezone('Europe/Warsaw', timezone('UTC', e.from_utc))::DATE AS period_from,
           timezone('Europe/Warsaw', timezone('UTC', e.to_utc))::DATE AS period_to
    FROM master e
    JOIN master w ON w.record_type = 'worker' AND w.rec_id = e.worker_id
    JOIN master d ON d.record_type = 'dimension' AND d.rec_id = e.dimension_id
    WHERE e.record_type = 'employment'
),
postings AS (
    SELECT DISTINCT trans_id, company, voucher, posting_type, ledger_date, dimension_id
    FROM hour_details
    WHERE valid_to IS NULL AND record_type = 'posting' AND trans_type = 2
      AND posting_type IN (121, 123, 134) AND ledger_origin NOT IN (57, 58)
),
invoiceable AS (
    SELECT h.trans_id, p.company = h.company AS own_company
    FROM hour_trans h
    JOIN master_data p ON p.record_type = 'line_property' AND p.line_property = h.line_property
    WHERE h.valid_to IS NULL AND p.valid_to IS NULL AND p.to_be_invoiced = 1
),
sale_flags AS (
    SELECT rec_id, trans_id, company, trans_status,
           (trans_status IN (4, 5, 6)
               AND trans_id IN (SELECT trans_id FROM invoiceable WHERE own_company)) IS TRUE AS invoiced,
           (trans_status IN (4, 5, 6) AND funding_type = 3
               AND trans_id IN (SELECT trans_id FROM invoiceable)) IS TRUE AS held,
           (trans_status IN (2, 3) AND funding_type IN (0, 2)) IS TRUE AS billable
    FROM hour_details WHERE record_type = 'sale' AND valid_to IS NULL
),
record_flags AS (
    SELECT *, bool_or(invoiced) OVER same_id AS any_invoiced, bool_or(held) OVER same_id AS any_held,
           bool_or(billable) OVER same_id AS any_billable
    FROM sale_flags WINDOW same_id AS (PARTITION BY rec_id)
),
statuses AS (
    SELECT DISTINCT rec_id, trans_id, company,
           CASE WHEN invoiced AND any_billable THEN if(any_held, 'PartiallyInvoicedWithOnhold', 'PartiallyInvoiced')
                WHEN invoiced THEN if(any_held, 'FullyInvoicedWithOnhold', 'Fuldt ud faktureret')
                WHEN billable AND NOT any_invoiced THEN 'Fakturerbar'
                WHEN trans_status = 9 THEN 'Reguleret' END AS invoice_status
    FROM record_flags WHERE invoice_status IS NOT NULL
),
details AS (SELECT * FROM hour_details WHERE valid_to IS NULL)
SELECT md5(h.project_id) AS project_id_key,
       md5(if(p.in_portfolio, h.project_id, '-1')) AS portfolio_key,
       md5(coalesce(h.category, '_null_') || '-' || coalesce(h.company, '_null_')) AS category_key,
       md5(coalesce(h.activity, '_null_')) AS activity_key,
       md5(if(h.company <> '1000', '-1', coalesce(d.department, '_null_'))) AS hierarchy_key,
       md5(coalesce(d.department, '_null_')) AS department_key,
       md5(coalesce(employed.worker_department, '_null_')) AS worker_hierarchy_key,
       md5(coalesce(employed.worker_department, '_null_')) AS worker_department_key,
       md5(coalesce(h.tax_group, '_null_')) AS tax_group_key,
       md5(coalesce(h.item_group, '_null_')) AS item_group_key,
       md5('-1') AS tax_direction_key, md5('-1') AS tax_code_key, h.trans_date,
       coalesce(nullif(posted.ledger_date, DATE '1900-01-01'), sale.ledger_date) AS finance_date,
       coalesce(s.member_key, md5(coalesce(s.project_id, '_null_') || '-1900-01-01')) AS share_key,
       coalesce(r.member_key, md5(concat_ws('-', coalesce(r.customer_account, '_null_'),
           coalesce(r.service_type, '_null_'), coalesce(r.payment_type, '_null_'),
           coalesce(r.management_service, '_null_'), '1900-01-01'))) AS rate_key,
       md5(coalesce(account.main_account::VARCHAR, '_null_')) AS main_account_key,
       md5('2') AS trans_type_key,
       md5(coalesce(w.personnel_number, '_null_')) AS personnel_number_key,
       w.personnel_number, h.rec_id, h.project_id, h.trans_id, h.qty,
       if(h.from_distribution = 1, 'Ja', 'Nej') AS from_distribution,
       if(h.is_distributed = 1, 'Ja', 'Nej') AS is_distributed, h.distribution_id,
       spent.price::DECIMAL(20, 2) * h.qty AS cost_amount,
       if(h.line_property = 'FAK', sale.price::DECIMAL(20, 2) * h.qty, NULL) AS sales_amount,
       h.company, spent.price AS cost_price, sale.price AS sales_price, h.voucher, h.line_property,
       origin.origin_label, h.hour_text,
       coalesce(if(i.invoice_status = 'Reguleret' OR h.line_property = 'FAK', i.invoice_status, NULL),
                'Kan ikke faktureres') AS invoice_status
FROM hour_trans h
LEFT JOIN master p ON p.record_type = 'project' AND p.project_id = h.project_id AND p.company = h.company
LEFT JOIN master s ON s.record_type = 'share' AND s.project_id = h.project_id
    AND h.trans_date BETWEEN s.from_date AND s.to_date
LEFT JOIN master r ON r.record_type = 'rate' AND r.customer_account = p.customer_account
    AND r.service_type = p.service_type AND r.payment_type = p.payment_type
    AND r.management_service = p.management_service AND h.trans_date BETWEEN r.from_date AND r.to_date
LEFT JOIN master d ON d.record_type = 'dimension' AND d.rec_id = h.dimension_id
LEFT JOIN master origin ON origin.record_type = 'origin' AND origin.origin_code = h.origin_code
LEFT JOIN details spent ON spent.record_type = 'cost' AND spent.trans_id = h.trans_id AND spent.company = h.company
LEFT JOIN details sale ON sale.record_type = 'sale' AND sale.trans_id = h.trans_id AND sale.company = h.company
LEFT JOIN postings posted ON posted.trans_id = h.trans_id AND posted.company = h.company AND posted.voucher = h.voucher
LEFT JOIN master account ON account.record_type = 'dimension' AND account.rec_id = posted.dimension_id
LEFT JOIN people w ON w.resource_id = h.resource_id
LEFT JOIN periods employed ON employed.personnel_number = w.personnel_number
    AND h.trans_date BETWEEN employed.period_from AND employed.period_to
LEFT JOIN statuses i ON i.trans_id = h.trans_id AND i.company = h.company
WHERE h.valid_to IS NULL AND h.project_id NOT IN ('P000001', 'P999998')
