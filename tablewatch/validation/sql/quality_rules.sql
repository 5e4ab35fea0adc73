WITH hours AS (SELECT * FROM hour_trans WHERE valid_to IS NULL),
entries AS (SELECT * FROM journal_entries WHERE valid_to IS NULL),
lines AS (SELECT * FROM ledger_lines WHERE valid_to IS NULL),
results (rule_name, table_name, rows_checked, violations) AS (
    SELECT 'hours_not_negative', 'hour_trans', count(*), count(*) FILTER (qty < 0) FROM hours
    UNION ALL
    SELECT 'hours_within_day', 'hour_trans', count(*), count(*) FILTER (qty > 24) FROM hours
    UNION ALL
    SELECT 'date_not_future', 'journal_entries', count(*), count(*) FILTER (accounting_date > DATE '2025-12-18')
    FROM entries
    UNION ALL
    SELECT 'account_filled', 'ledger_lines', count(*), count(*) - count(main_account) FROM lines
    UNION ALL
    SELECT 'currency_known', 'ledger_lines', count(*),
           count(*) FILTER (currency NOT IN ('DKK', 'EUR', 'SEK', 'USD', 'NOK'))
    FROM lines
    UNION ALL
    SELECT 'credit_not_positive', 'ledger_lines', count(*), count(*) FILTER (is_credit = 1 AND amount > 0) FROM lines
    UNION ALL
    SELECT 'entry_exists', 'ledger_lines', count(*),
           count(entry_id) FILTER (entry_id NOT IN (SELECT rec_id FROM entries))
    FROM lines
)
SELECT *, 0 AS expected, violations = 0 AS passed FROM results
