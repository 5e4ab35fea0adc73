SELECT table_name AS dataset, event_at AS last_refresh_at, coalesce(status, 'Unknown') AS last_status,
       CASE last_status WHEN 'Unknown' THEN 'wait' WHEN 'Disabled' THEN 'blocked' ELSE 'go' END AS decision,
       if(status = 'Failed', error_message, NULL) AS error_message
FROM activity_events
WHERE activity_type = 'Refresh' AND table_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY event_at DESC, event_id DESC) = 1
