WITH RECURSIVE links AS (
    SELECT DISTINCT upstream_table, table_name FROM activity_events
    WHERE activity_type = 'Transform' AND status = 'Success' AND upstream_table <> table_name
),
paths (upstream_table, downstream_table, hops) USING KEY (upstream_table, downstream_table) AS (
    SELECT upstream_table, table_name, 1 FROM links
    UNION ALL
    SELECT DISTINCT p.upstream_table, k.table_name, p.hops + 1
    FROM paths p JOIN links k ON k.upstream_table = p.downstream_table
    WHERE NOT EXISTS (
        FROM recurring.paths seen WHERE seen.upstream_table = p.upstream_table AND seen.downstream_table = k.table_name
    )
)
SELECT * FROM paths WHERE upstream_table <> downstream_table
