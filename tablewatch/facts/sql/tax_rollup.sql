WITH links AS (
    SELECT DISTINCT line_id, relationship, company, tax_id
    FROM tax_records WHERE record_type = 'link' AND valid_to IS NULL
)
SELECT k.line_id, max(k.relationship) AS relationship, max(k.company) AS company,
       max(t.voucher) AS voucher, max(t.trans_date) AS trans_date, max(t.tax_code) AS tax_code,
       max(t.tax_direction) AS tax_direction, max(t.tax_group) AS tax_group,
       max(t.item_group) AS item_group, max(t.tax_currency) AS tax_currency,
       try_cast(sum(t.base_amount) AS DECIMAL(32, 16)) AS base_amount,
       try_cast(sum(t.tax_value) AS DECIMAL(32, 16)) AS tax_value,
       try_cast(sum(t.tax_amount) AS DECIMAL(32, 16)) AS tax_amount,
       try_cast(sum(t.tax_in_cost) AS DECIMAL(32, 16)) AS tax_in_cost
FROM links k
JOIN tax_records t ON t.rec_id = k.tax_id AND t.company = k.company
WHERE t.record_type = 'trans' AND t.valid_to IS NULL AND t.tax_code <> 'Ingen moms'
GROUP BY k.line_id
