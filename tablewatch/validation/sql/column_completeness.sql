WITH records (table_name, modified_at, cells) AS (
    SELECT 'ledger_lines', modified_at, to_json(t) FROM ledger_lines t WHERE valid_to IS NULL
    UNION ALL
    SELECT 'journal_entries', modified_at, to_json(t) FROM journal_entries t WHERE valid_to IS NULL
    UNION ALL
    SELECT 'hour_trans', modified_at, to_json(t) FROM hour_trans t WHERE valid_to IS NULL
),
cells AS (
    SELECT table_name, column_name, data_type, modified_at, cells IS NOT NULL AS is_row, cells ->> column_name AS cell
    FROM information_schema.columns LEFT JOIN records USING (table_name)
    WHERE table_name IN ('ledger_lines', 'journal_entries', 'hour_trans')
      AND column_name NOT IN ('valid_from', 'valid_to')
)
SELECT table_name, column_name, count(*) FILTER (is_row) AS row_count, row_count - count(cell) AS null_count,
       count(*) FILTER (data_type = 'VARCHAR' AND regexp_full_match(cell, ' *')) AS blank_count,
       100 * count(cell) / nullif(row_count, 0) AS filled_pct
FROM cells
GROUP BY table_name, column_name
