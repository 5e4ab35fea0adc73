WITH observations AS (
    SELECT DISTINCT * FROM activity_events
    WHERE activity_type = 'Metadata' AND table_name IS NOT NULL AND source_columns IS NOT NULL
),
pairs AS (
    SELECT *, lag(event_id) OVER (PARTITION BY table_schema, table_name ORDER BY event_at, event_id) AS earlier_id
    FROM observations
    QUALIFY earlier_id IS NOT NULL
),
listed AS (
    SELECT event_id, unnest(source_columns) AS item, generate_subscripts(source_columns, 1) AS place FROM observations
),
layouts AS (
    SELECT event_id, item.name AS column_name, item.data_type, item.is_nullable, place
    FROM listed WHERE item.name IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY event_id, item.name)
),
earlier AS (SELECT l.* REPLACE (p.event_id AS event_id) FROM pairs p JOIN layouts l ON l.event_id = p.earlier_id)
SELECT event_id, table_schema, table_name, column_name,
       CASE WHEN o.place IS NULL THEN 'Added' WHEN n.place IS NULL THEN 'Removed' ELSE 'Modified' END AS change_type,
       o.data_type AS old_type, n.data_type AS new_type, o.is_nullable AS old_nullable, n.is_nullable AS new_nullable,
       event_at AS detected_at
FROM earlier o
FULL JOIN layouts n USING (event_id, column_name)
JOIN pairs USING (event_id)
WHERE change_type <> 'Modified' OR old_type IS DISTINCT FROM new_type OR old_nullable IS DISTINCT FROM new_nullable
