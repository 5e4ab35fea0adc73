WITH latest AS (
    SELECT * FROM ledger_export WHERE rec_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY row_version DESC) = 1
)
SELECT t.rec_id,
       array_to_string([name FOR name IN [
               'amount', 'currency', 'currency_amount', 'deep_link', 'dimension_id', 'entry_id', 'fin_tag',
               'is_correction', 'is_credit', 'ledger_account', 'line_text', 'main_account', 'posting_type',
               'source_entry']
           IF json_extract_string(t.cells, name) IS DISTINCT FROM json_extract_string(s.cells, name)], ','
       ) AS differing_columns,
       s.amount AS source_amount, t.amount AS target_amount,
       if(s.modified_at > TIMESTAMP '2025-12-01', 'pending', 'missed') AS cause
FROM (SELECT *, to_json(l) AS cells FROM ledger_lines l WHERE valid_to IS NULL) t
JOIN (SELECT *, to_json(e) AS cells FROM latest e) s ON s.rec_id = t.rec_id
WHERE differing_columns <> ''
