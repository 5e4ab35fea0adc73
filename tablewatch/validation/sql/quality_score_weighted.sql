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
),
contents AS (
    SELECT table_name, coalesce(100 * count(cell) / nullif(count(*) FILTER (is_row), 0), 0) AS completeness,
           TIMESTAMP '2025-12-18 18:30:00' - max(modified_at) AS age
    FROM cells GROUP BY table_name
),
checks AS (
    SELECT table_name, avg(if(is_match, 100, 0)) FILTER (check_type = 'checksum') AS sums_passed,
           avg(if(bronze_silver_match AND silver_gold_match, 100, 0)) FILTER (check_type = 'medallion') AS layers_passed
    FROM validation_log WHERE checked_at >= TIMESTAMP '2025-12-11 18:30:00' GROUP BY table_name
)
SELECT table_name, completeness, coalesce(sums_passed, 100) AS accuracy,
       CASE WHEN age <= INTERVAL 2 HOUR THEN 100 WHEN age <= INTERVAL 6 HOUR THEN 75
            WHEN age <= INTERVAL 12 HOUR THEN 50 WHEN age <= INTERVAL 24 HOUR THEN 25 ELSE 0 END::DOUBLE AS timeliness,
       coalesce(layers_passed, 100) AS consistency,
       0.3 * completeness + 0.3 * accuracy + 0.2 * timeliness + 0.2 * consistency AS quality_score
FROM contents LEFT JOIN checks USING (table_name)
