WITH
{{stored_sessions}},
{{stored_readings}},
{{stored_requests}},
{{stored_events}},
{{stored_messages}},
all_logs AS (
    SELECT 'server_sessions' AS table_name, log_id AS row_id, startup AS event_time, * FROM stored_sessions
    UNION ALL BY NAME
    SELECT 'server_metrics' AS table_name, metric_id AS row_id, metric_timestamp AS event_time, * FROM stored_readings
    UNION ALL BY NAME
    SELECT 'app_logs' AS table_name, app_log_id AS row_id, app_timestamp AS event_time, * FROM stored_requests
    UNION ALL BY NAME
    SELECT 'security_logs' AS table_name, sec_log_id AS row_id, sec_timestamp AS event_time, * FROM stored_events
    UNION ALL BY NAME
    SELECT 'production_logs' AS table_name, prod_log_id AS row_id, prod_timestamp AS event_time, * FROM stored_messages
)
SELECT lookup, table_name, row_id, log_id, event_time, client_ip, http_method, end_point,
       status_code, security_level, cpu_utilization_pct, memory_space_usage_mb, message, shutdown
FROM (
    SELECT 'address' AS lookup, * FROM all_logs WHERE client_ip = '198.18.7.1'
    UNION ALL
    SELECT 'period', * FROM all_logs WHERE event_time >= '2025-03-10' AND event_time < '2025-03-17'
)
WHERE server_id = 2
