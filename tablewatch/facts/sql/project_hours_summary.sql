WITH prices AS (
    SELECT record_type, trans_id, company, price
    FROM hour_details WHERE valid_to IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY record_type, trans_id, company ORDER BY rec_id DESC, price DESC NULLS LAST) = 1
)
SELECT h.company, h.project_id, date_trunc('month', h.trans_date)::DATE AS month_start,
       count(*) AS bookings, coalesce(sum(h.qty), 0) AS total_hours,
       coalesce(sum(h.qty) FILTER (h.line_property = 'FAK'), 0) AS chargeable_hours,
       coalesce(sum(c.price::DECIMAL(20, 2) * h.qty), 0) AS cost_amount,
       coalesce(sum(s.price::DECIMAL(20, 2) * h.qty) FILTER (h.line_property = 'FAK'), 0) AS sales_amount
FROM hour_trans h
LEFT JOIN prices c ON c.record_type = 'cost' AND c.trans_id = h.trans_id AND c.company = h.company
LEFT JOIN prices s ON s.record_type = 'sale' AND s.trans_id = h.trans_id AND s.company = h.company
WHERE h.valid_to IS NULL AND h.project_id NOT IN ('P000001', 'P999998')
GROUP BY ALL
