WITH copies AS (SELECT DISTINCT * FROM activity_events WHERE activity_type = 'Copy'),
parsed AS (
    SELECT *,
           [coalesce(CASE WHEN regexp_full_match(metric, ' *[+-]?[0-9]+ *') THEN try_cast(metric AS BIGINT)
                          WHEN regexp_full_match(metric, ' *[+-]?[0-9]*[.]?[0-9]*([eE][+-]?[0-9]+)? *')
                          THEN try_cast(trunc(try_cast(metric AS DOUBLE)) AS BIGINT) END, 0)
            FOR metric IN [rows_read, rows_copied, data_read, data_written, copy_duration]] AS metrics,
           coalesce(try_cast(metrics[5] AS INTEGER), 0) AS seconds
    FROM copies
),
-- Hundredths of a fraction, in whole numbers, with halves going to the even neighbour.
sized AS (
    SELECT *,
           [((200 * f[1] + f[2]) // (2 * f[2]) - ((200 * f[1]) % (4 * f[2]) = f[2])::INTEGER) / 100
            FOR f IN [[greatest(metrics[3], 0)::HUGEINT, 1048576], [greatest(metrics[4], 0), 1048576],
                      [if(seconds > 0, greatest(metrics[4], 0), 0), 1048576::HUGEINT * greatest(seconds, 1)]]] AS sizes
    FROM parsed
)
SELECT event_id AS log_id, coalesce(run_id, '') AS run_id, nullif(job_name, '') AS job_name,
       nullif(table_schema, '') AS table_schema, coalesce(table_name, '') AS table_name,
       metrics[1] AS rows_read, metrics[2] AS rows_copied, sizes[1] AS data_read_mb, sizes[2] AS data_written_mb,
       seconds AS duration_seconds, sizes[3] AS throughput_mbps, coalesce(status, 'Success') AS status,
       nullif(error_message, '') AS error_message, 'erp_main' AS source_database,
       concat('bronze/', strftime(event_at, '%Y%m%d'), '/', table_name, '.parquet') AS target_path,
       event_at AS started_at, event_at AS ended_at, event_at AS created_at
FROM sized
