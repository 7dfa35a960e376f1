WITH
checked (table_name, server_id, row_id, column_name, value, lowest, highest) AS (
    SELECT 'server_sessions', server_id, log_id, 'cost', cost::DECIMAL(21, 2), 0, NULL
    FROM server_sessions
    UNION ALL
    SELECT 'server_metrics', server_id, metric_id,
           unnest(['disk_space_usage_mb', 'memory_space_usage_mb', 'temperature_c',
                   'cpu_utilization_pct']),
           unnest([disk_space_usage_mb, memory_space_usage_mb, temperature_c, cpu_utilization_pct]),
           unnest([0, 0, -50, 0]), unnest([NULL, NULL, 150, 100])
    FROM server_metrics
    UNION ALL
    SELECT 'app_logs', server_id, app_log_id, 'status_code', status_code, 100, 599
    FROM app_logs
    UNION ALL
    SELECT 'production_logs', server_id, prod_log_id, 'status_code', status_code, 100, 599
    FROM production_logs
)
SELECT table_name, server_id, row_id, column_name, value::DECIMAL(21, 2) AS bad_value
FROM checked
WHERE value < lowest OR value > highest
