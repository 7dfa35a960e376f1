child_rows (table_name, server_id, row_id, log_id, event_time, received_at) AS (
    SELECT 'server_metrics', server_id, metric_id, log_id, metric_timestamp, received_at
    FROM server_metrics
    UNION ALL
    SELECT 'app_logs', server_id, app_log_id, log_id, app_timestamp, received_at
    FROM app_logs
    UNION ALL
    SELECT 'security_logs', server_id, sec_log_id, log_id, sec_timestamp, received_at
    FROM security_logs
    UNION ALL
    SELECT 'production_logs', server_id, prod_log_id, log_id, prod_timestamp, received_at
    FROM production_logs
)
