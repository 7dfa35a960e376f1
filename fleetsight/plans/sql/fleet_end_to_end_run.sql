WITH
{{stored_sessions}},
{{stored_readings}},
{{stored_requests}},
{{stored_events}},
{{stored_messages}},
{{fleet_status}}
SELECT server_id,
       (SELECT count(*) FROM stored_sessions WHERE server_id = s.server_id) AS sessions,
       (SELECT count(*) FROM stored_readings WHERE server_id = s.server_id) AS readings,
       requests,
       (SELECT count(*) FROM stored_events WHERE server_id = s.server_id) AS security_events,
       (SELECT count(*) FROM stored_messages WHERE server_id = s.server_id) AS production_rows,
       last_seen, rollup_hours, request_errors, block_alerts, alerted_bursts AS brute_force_alerts
FROM fleet_status AS s
