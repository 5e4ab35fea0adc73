SELECT l.rec_id, l.main_account, l.amount,
       CASE WHEN l.fin_tag = 0 THEN -1 ELSE l.fin_tag END AS fin_tag,
       e.company, e.voucher, e.accounting_date, e.created_at::DATE AS posting_date,
       coalesce(d.department, '-1') AS department, coalesce(d.cost_center, '-1') AS cost_center, d.project_id
FROM ledger_lines l
LEFT JOIN journal_entries e ON e.rec_id = l.entry_id
LEFT JOIN master_data d ON d.record_type = 'dimension' AND d.rec_id = l.dimension_id
WHERE coalesce(l.valid_to, e.valid_to, d.valid_to) IS NULL
