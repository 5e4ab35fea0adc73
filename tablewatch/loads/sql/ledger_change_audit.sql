WITH versions AS (SELECT * FROM ledger_lines WHERE valid_to IS NULL OR valid_to > valid_from),
edges AS (
    SELECT *, 'new' AS side, valid_from AS changed_at FROM versions
    UNION ALL
    SELECT *, 'old', valid_to FROM versions WHERE valid_to IS NOT NULL
),
chosen AS (
    SELECT * FROM edges
    QUALIFY row_number() OVER (PARTITION BY rec_id, changed_at, side ORDER BY
        entry_id DESC NULLS LAST, main_account DESC NULLS LAST, dimension_id DESC NULLS LAST,
        ledger_account DESC NULLS LAST, posting_type DESC NULLS LAST, fin_tag DESC NULLS LAST,
        currency DESC NULLS LAST, amount DESC NULLS LAST, currency_amount DESC NULLS LAST,
        is_credit DESC NULLS LAST, is_correction DESC NULLS LAST, line_text DESC NULLS LAST,
        deep_link DESC NULLS LAST, source_entry DESC NULLS LAST) = 1
)
SELECT rec_id, changed_at,
       CASE WHEN o.side IS NULL THEN 'Insert' WHEN n.side IS NULL THEN 'Delete' ELSE 'Update' END AS action,
       if(o.side IS NULL OR n.side IS NULL, NULL, concat_ws(',',
           if(o.amount IS DISTINCT FROM n.amount, 'amount', NULL),
           if(o.currency IS DISTINCT FROM n.currency, 'currency', NULL),
           if(o.currency_amount IS DISTINCT FROM n.currency_amount, 'currency_amount', NULL),
           if(o.deep_link IS DISTINCT FROM n.deep_link, 'deep_link', NULL),
           if(o.dimension_id IS DISTINCT FROM n.dimension_id, 'dimension_id', NULL),
           if(o.entry_id IS DISTINCT FROM n.entry_id, 'entry_id', NULL),
           if(o.fin_tag IS DISTINCT FROM n.fin_tag, 'fin_tag', NULL),
           if(o.is_correction IS DISTINCT FROM n.is_correction, 'is_correction', NULL),
           if(o.is_credit IS DISTINCT FROM n.is_credit, 'is_credit', NULL),
           if(o.ledger_account IS DISTINCT FROM n.ledger_account, 'ledger_account', NULL),
           if(o.line_text IS DISTINCT FROM n.line_text, 'line_text', NULL),
           if(o.main_account IS DISTINCT FROM n.main_account, 'main_account', NULL),
           if(o.posting_type IS DISTINCT FROM n.posting_type, 'posting_type', NULL),
           if(o.source_entry IS DISTINCT FROM n.source_entry, 'source_entry', NULL))) AS changed_columns,
       o.main_account AS old_main_account, n.main_account AS new_main_account,
       o.amount AS old_amount, n.amount AS new_amount,
       coalesce(n.amount, 0)::DECIMAL(19, 2) - coalesce(o.amount, 0) AS amount_change,
       o.line_text AS old_line_text, n.line_text AS new_line_text
FROM (FROM chosen WHERE side = 'old') o FULL JOIN (FROM chosen WHERE side = 'new') n USING (rec_id, changed_at)
