WITH links AS (SELECT * FROM vendor_vouchers WHERE record_type = 'link' AND starts_with(voucher, 'K-')),
trans AS (SELECT DISTINCT voucher, company FROM vendor_vouchers WHERE record_type = 'trans' AND valid_to IS NULL),
projects AS (SELECT DISTINCT project_id FROM master_data WHERE record_type = 'project' AND valid_to IS NULL),
tax AS (
    SELECT k.line_id, max(t.tax_code) AS tax_code, max(t.tax_direction) AS tax_direction,
           max(t.tax_group) AS tax_group, max(t.item_group) AS item_group, max(t.tax_currency) AS tax_currency,
           try_cast(sum(t.tax_value) AS DECIMAL(32, 16)) AS tax_value,
           try_cast(sum(t.tax_amount) AS DECIMAL(32, 16)) AS tax_amount,
           try_cast(sum(t.tax_in_cost) AS DECIMAL(32, 16)) AS tax_in_cost
    FROM (SELECT DISTINCT line_id, relationship, company, tax_id
          FROM tax_records WHERE record_type = 'link' AND valid_to IS NULL) k
    JOIN tax_records t ON t.rec_id = k.tax_id AND t.company = k.company
    WHERE t.record_type = 'trans' AND t.valid_to IS NULL AND t.tax_code <> 'Ingen moms'
    GROUP BY k.line_id
    HAVING max(k.relationship) = 2
)
SELECT md5(if(l.fin_tag IN (0, -1), '-1-_null_',
              coalesce(l.fin_tag::VARCHAR, '_null_') || '-' || coalesce(e.company, '_null_'))) AS fin_tag_key,
       md5(coalesce(l.main_account::VARCHAR, '_null_')) AS main_account_key,
       md5(coalesce(l.currency, '_null_')) AS currency_key,
       md5(coalesce(l.posting_type::VARCHAR, '_null_')) AS posting_type_key,
       md5(coalesce(e.journal_category::VARCHAR, '_null_')) AS journal_category_key,
       md5(coalesce(e.period_type::VARCHAR, '_null_')) AS period_type_key,
       md5(coalesce(d.department, '-1')) AS department_key,
       md5(coalesce(d.cost_center, '-1')) AS cost_center_key,
       md5(coalesce(p.project_id, '_null_')) AS project_key,
       md5(coalesce(e.company, '_null_')) AS company_key,
       md5(coalesce(x.tax_code, '_null_')) AS tax_code_key,
       md5(coalesce(x.tax_direction::VARCHAR, '_null_')) AS tax_direction_key,
       md5(coalesce(x.tax_group, '_null_')) AS tax_group_key,
       md5(coalesce(x.item_group, '_null_')) AS item_group_key,
       md5(if(e.company <> '1000', '-1', coalesce(d.department, '-1'))) AS hierarchy_key,
       main_account_key AS sum_account_key,
       md5(coalesce(t.voucher, o.voucher, '-1') || '-' || coalesce(t.company, o.company, '_null_')) AS vendor_key,
       e.accounting_date, l.rec_id, l.ledger_account, l.amount, l.currency_amount, l.line_text,
       l.is_credit, if(l.is_credit = 1, 'Kredit', 'Debet') AS credit_text,
       l.is_correction, if(l.is_correction = 1, 'Ja', 'Nej') AS correction_text,
       e.created_by, e.journal_number, e.voucher, e.company, l.deep_link, l.source_entry,
       x.tax_amount, x.tax_in_cost, x.tax_value, x.tax_currency,
       e.created_at::DATE AS posting_date, e.document_date
FROM ledger_lines l
LEFT JOIN journal_entries e ON e.rec_id = l.entry_id
LEFT JOIN master_data d ON d.record_type = 'dimension' AND d.rec_id = l.dimension_id
LEFT JOIN links k ON k.voucher = e.voucher AND k.company = e.company
LEFT JOIN links o ON o.voucher_group = k.voucher_group AND o.company = k.company AND o.rec_version = 1
LEFT JOIN trans t ON t.voucher = e.voucher AND t.company = e.company
LEFT JOIN tax x ON x.line_id = l.rec_id
LEFT JOIN projects p ON p.project_id = d.project_id
WHERE coalesce(l.valid_to, e.valid_to, d.valid_to, k.valid_to, o.valid_to) IS NULL
