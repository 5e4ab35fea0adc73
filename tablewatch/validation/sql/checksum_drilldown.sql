WITH latest AS (
    SELECT * FROM ledger_export WHERE rec_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY row_version DESC) = 1
),
source AS (
    SELECT main_account, currency, count(*) AS n, sum(amount) AS total
    FROM latest WHERE is_deleted IS NOT TRUE GROUP BY ALL
),
target AS (
    SELECT main_account, currency, count(*) AS n, sum(amount) AS total
    FROM ledger_lines WHERE valid_to IS NULL GROUP BY ALL
)
SELECT coalesce(s.main_account, t.main_account) AS main_account, coalesce(s.currency, t.currency) AS currency,
       coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
       coalesce(s.total, 0) AS source_sum, coalesce(t.total, 0) AS target_sum,
       abs(source_sum - target_sum) AS difference, source_rows = target_rows AS rows_match,
       difference < 0.01 AS sum_match
FROM source s
FULL JOIN target t ON t.main_account IS NOT DISTINCT FROM s.main_account AND t.currency IS NOT DISTINCT FROM s.currency
