cleaned_rows AS (
    SELECT 'server_sessions' AS table_name, server_id, log_id AS row_id, received_at,
           date_trunc('second', startup + INTERVAL 500 MILLISECOND) AS event_time,
           coalesce(cost, 0) >= 0 AS is_in_order, false AS is_flagged,
           row_number() OVER (ORDER BY event_time) AS tie
    FROM server_sessions
    UNION ALL
    SELECT 'server_metrics', server_id, metric_id, received_at,
           date_trunc('second', metric_timestamp + INTERVAL 500 MILLISECOND) AS event_time,
           log_id IS NOT NULL AND temperature_c BETWEEN -50 AND 150
           AND cpu_utilization_pct BETWEEN 0 AND 100
           AND disk_space_usage_mb >= 0 AND memory_space_usage_mb >= 0,
           false, row_number() OVER (ORDER BY log_id, event_time)
    FROM server_metrics
    UNION ALL
    SELECT 'app_logs', server_id, app_log_id, received_at,
           date_trunc('second', app_timestamp + INTERVAL 500 MILLISECOND) AS event_time,
           log_id IS NOT NULL AND event_type_id IS NOT NULL AND status_code BETWEEN 100 AND 599
           AND length(client_ip) <= 45 AND length(http_method) <= 10 AND length(end_point) <= 255,
           status_code >= 400,
           row_number() OVER (ORDER BY log_id, event_time, lower(client_ip), upper(http_method),
                                       event_type_id, end_point, status_code)
    FROM app_logs
    UNION ALL
    SELECT 'security_logs', server_id, sec_log_id, received_at,
           date_trunc('second', sec_timestamp + INTERVAL 500 MILLISECOND) AS event_time,
           log_id IS NOT NULL AND event_type_id IS NOT NULL
           AND lower(security_level) IN ('low', 'medium', 'high', 'suspicious', 'blocked')
           AND length(client_ip) <= 45 AND length(end_point) <= 255,
           lower(security_level) IN ('suspicious', 'blocked'),
           row_number() OVER (ORDER BY log_id, event_time, lower(client_ip), lower(security_level))
    FROM security_logs
    UNION ALL
    SELECT 'production_logs', server_id, prod_log_id, received_at,
           date_trunc('second', prod_timestamp + INTERVAL 500 MILLISECOND) AS event_time,
           log_id IS NOT NULL AND developer_id IS NOT NULL AND process_id IS NOT NULL
           AND status_code BETWEEN 100 AND 599 AND length(message) <= 500,
           false, row_number() OVER (ORDER BY log_id, event_time)
    FROM production_logs
),
judged_rows AS (
    SELECT *, (is_in_order AND event_time IS NOT NULL
               AND server_id IN (SELECT server_id FROM servers)) IS TRUE AS is_valid
    FROM cleaned_rows
)
