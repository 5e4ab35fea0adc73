WITH invoiceable AS (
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
)
SELECT * FROM statuses
