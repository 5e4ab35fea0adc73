WITH silver AS (SELECT * FROM ledger_lines WHERE valid_to IS NULL),
gold AS (SELECT l.rec_id FROM silver l LEFT JOIN journal_entries e ON e.rec_id = l.entry_id WHERE e.valid_to IS NULL),
exported AS (SELECT rec_id FROM ledger_export WHERE rec_id IS NOT NULL),
layers AS (
    SELECT rec_id, rec_id IN (FROM exported) AS in_source, rec_id IN (SELECT rec_id FROM ledger_lines) AS in_bronze,
           rec_id IN (SELECT rec_id FROM silver) AS in_silver, rec_id IN (FROM gold) AS in_gold
    FROM (FROM exported UNION SELECT rec_id FROM ledger_lines)
)
SELECT *, CASE WHEN in_silver AND NOT in_source THEN 'orphaned' WHEN NOT in_source AND NOT in_silver THEN 'retired'
               WHEN NOT in_bronze THEN 'missing_in_bronze' WHEN NOT in_silver THEN 'missing_in_silver'
               ELSE 'missing_in_gold' END AS finding
FROM layers
WHERE NOT (in_source AND in_bronze AND in_silver AND in_gold)
