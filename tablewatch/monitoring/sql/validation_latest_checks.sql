SELECT check_id, check_type, table_name, column_name, checked_at, source_rows, bronze_rows, silver_rows, gold_rows,
       mismatch_count, status, source_sum, bronze_sum, difference,
       CASE WHEN check_type <> 'medallion' THEN if(is_match, '✓ Pass', '✗ Fail') END AS verdict,
       CASE WHEN check_type = 'medallion' THEN if(bronze_silver_match, '✓', '✗') END AS bronze_to_silver,
       CASE WHEN check_type = 'medallion' THEN if(silver_gold_match, '✓', '✗') END AS silver_to_gold
FROM validation_log
WHERE check_type IN ('rowcount', 'checksum', 'medallion')
QUALIFY checked_at = max(checked_at) OVER (PARTITION BY check_type)
