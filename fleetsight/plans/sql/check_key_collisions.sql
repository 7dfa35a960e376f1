WITH
delivered (table_name, server_id, row_id, received_at, version) AS (
    SELECT 'server_sessions', server_id, log_id, received_at,
           dense_rank() OVER (ORDER BY startup, shutdown, cost)
    FROM server_sessions
    UNION ALL
    SELECT 'server_metrics', server_id, metric_id, received_at,
           dense_rank() OVER (ORDER BY log_id, metric_timestamp, temperature_c, disk_space_usage_mb,
                                       memory_space_usage_mb, cpu_utilization_pct)
    FROM server_metrics
    UNION ALL
    SELECT 'app_logs', server_id, app_log_id, received_at,
           dense_rank() OVER (ORDER BY log_id, app_timestamp, client_ip, http_method, event_type_id,
                                       end_point, status_code)
    FROM app_logs
    UNION ALL
    SELECT 'security_logs', server_id, sec_log_id, received_at,
           dense_rank() OVER (ORDER BY log_id, sec_timestamp, client_ip, security_level,
                                       event_type_id, end_point)
    FROM security_logs
    UNION ALL
    SELECT 'production_logs', server_id, prod_log_id, received_at,
           dense_rank() OVER (ORDER BY log_id, prod_timestamp, developer_id, process_id,
                                       status_code, message)
    FROM production_logs
)
SELECT table_name, server_id, row_id, count(*) AS deliveries, count(DISTINCT version) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM delivered
GROUP BY ALL
HAVING deliveries > 1
