WITH months AS (
    SELECT e.company, l.main_account, date_trunc('month', e.accounting_date)::DATE AS month_start,
           count(*) AS postings,
           coalesce(sum(l.amount) FILTER (l.is_credit IS DISTINCT FROM 1), 0) AS debit_amount,
           coalesce(sum(l.amount) FILTER (l.is_credit = 1), 0) AS credit_amount,
           coalesce(sum(l.amount), 0) AS net_amount
    FROM ledger_lines l JOIN journal_entries e ON e.rec_id = l.entry_id
    WHERE l.valid_to IS NULL AND e.valid_to IS NULL AND e.accounting_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(net_amount) OVER (PARTITION BY company, main_account ORDER BY month_start) AS balance
FROM months
