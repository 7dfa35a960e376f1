SELECT *, cost::DOUBLE / nullif(requests, 0) AS cost_per_request
FROM (SELECT server_id, log_id, max(cost) AS cost FROM server_sessions GROUP BY ALL) AS s,
LATERAL (
    SELECT count(*) AS requests, count(*) FILTER (status_code >= 400) AS request_errors,
           count(DISTINCT lower(client_ip)) AS client_count
    FROM app_logs WHERE server_id = s.server_id AND log_id = s.log_id
),
LATERAL (
    SELECT count(*) AS readings, max(cpu_utilization_pct) AS peak_cpu
    FROM server_metrics WHERE server_id = s.server_id AND log_id = s.log_id
),
LATERAL (
    SELECT count(*) AS security_events
    FROM security_logs WHERE server_id = s.server_id AND log_id = s.log_id
),
LATERAL (
    SELECT count(*) FILTER (status_code BETWEEN 400 AND 599) AS production_errors
    FROM production_logs WHERE server_id = s.server_id AND log_id = s.log_id
)
