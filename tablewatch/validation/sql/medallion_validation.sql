WITH layers (table_name, bronze_rows, silver_rows, gold_rows) AS (
    SELECT 'ledger_lines', count(*), count(DISTINCT t),
           count(DISTINCT t) FILTER (entry_id IN (SELECT rec_id FROM journal_entries WHERE valid_to IS NULL))
    FROM ledger_lines t WHERE valid_to IS NULL
    UNION ALL
    SELECT 'journal_entries', count(*), count(DISTINCT t),
           count(DISTINCT t)
    FROM journal_entries t WHERE valid_to IS NULL
    UNION ALL
    SELECT 'hour_trans', count(*), count(DISTINCT t),
           count(DISTINCT t) FILTER (project_id NOT IN ('P000001', 'P999998'))
    FROM hour_trans t WHERE valid_to IS NULL
    UNION ALL
    SELECT 'tax_records', count(*), count(DISTINCT t),
           count(DISTINCT t) FILTER (tax_code IS DISTINCT FROM 'Ingen moms')
    FROM tax_records t WHERE valid_to IS NULL
    UNION ALL
    SELECT 'master_data', count(*), count(DISTINCT t),
           count(DISTINCT t)
    FROM master_data t WHERE valid_to IS NULL
)
SELECT *, bronze_rows = silver_rows AS bronze_silver_match, silver_rows = gold_rows AS silver_gold_match,
       TIMESTAMP '2025-12-18 18:30:00' AS checked_at
FROM layers
