WITH
{{graded_readings}},
marked (server_id, happened, log, is_marked) AS (
    SELECT server_id, startup, 'sessions', true FROM server_sessions
    UNION ALL
    SELECT server_id, app_timestamp, 'requests', status_code >= 400 FROM app_logs
    UNION ALL
    SELECT server_id, metric_timestamp, 'readings', overloaded FROM graded_readings
    UNION ALL
    SELECT server_id, prod_timestamp, 'messages',
           regexp_matches(lower(message), 'failure|crash|error|exception')
    FROM production_logs
    UNION ALL
    SELECT server_id, sec_timestamp, 'events', lower(security_level) IN ('suspicious', 'blocked')
    FROM security_logs
)
SELECT server_id, happened::DATE AS log_date, location,
       count(*) FILTER (log = 'sessions') AS startups,
       count(*) FILTER (log = 'requests') AS requests,
       count(*) FILTER (log = 'requests' AND is_marked) AS request_errors,
       count(*) FILTER (log = 'readings' AND is_marked) AS overloaded_readings,
       count(*) FILTER (log = 'messages' AND is_marked) AS crash_messages,
       count(*) FILTER (log = 'events' AND is_marked) AS flagged_events
FROM marked LEFT JOIN servers USING (server_id)
WHERE happened IS NOT NULL
GROUP BY ALL
