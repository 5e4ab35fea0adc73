SELECT table_id, row_number() OVER (ORDER BY load_priority, source_table, table_id) AS load_order,
       source_schema, source_table, target_schema, target_table, watermark_column, key_columns,
       coalesce(watermark_value, TIMESTAMP '1900-01-01') AS watermark_value,
       (date_diff('minute', last_load_at, TIMESTAMP '2025-12-18 18:30:00') > 30) IS NOT FALSE AS is_due
FROM table_config
WHERE is_active
