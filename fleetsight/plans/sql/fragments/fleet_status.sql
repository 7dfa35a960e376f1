stored_bursts AS (
    SELECT server_id
    FROM stored_events
    WHERE security_level IN ('Suspicious', 'Blocked') AND lower(end_point) IN ('/login', '/admin')
    GROUP BY server_id, client_ip, date_trunc('minute', sec_timestamp)
    HAVING count(*) >= 3
),
fleet_status AS (
    SELECT s.server_id,
           greatest(s.last_seen, (SELECT max(startup) FROM stored_sessions
                                  WHERE server_id = s.server_id)) AS last_seen,
           (SELECT count(DISTINCT date_trunc('hour', app_timestamp)) FROM stored_requests
            WHERE server_id = s.server_id) AS rollup_hours,
           (SELECT count(*) FROM stored_requests WHERE server_id = s.server_id) AS requests,
           (SELECT count(*) FROM stored_requests
            WHERE server_id = s.server_id AND status_code >= 400) AS request_errors,
           (SELECT count(*) FROM stored_events
            WHERE server_id = s.server_id
              AND security_level IN ('Suspicious', 'Blocked')) AS block_alerts,
           (SELECT count(*) FROM stored_bursts WHERE server_id = s.server_id) AS alerted_bursts
    FROM servers AS s
)
