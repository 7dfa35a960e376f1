WITH
texts (table_name, server_id, row_id, column_name, value, longest) AS (
    SELECT 'app_logs', server_id, app_log_id, unnest(['client_ip', 'http_method', 'end_point']),
           unnest([client_ip, http_method, end_point]), unnest([45, 10, 255])
    FROM app_logs
    UNION ALL
    SELECT 'security_logs', server_id, sec_log_id, unnest(['client_ip', 'end_point']),
           unnest([client_ip, end_point]), unnest([45, 255])
    FROM security_logs
    UNION ALL
    SELECT 'production_logs', server_id, prod_log_id, 'message', message, 500
    FROM production_logs
)
SELECT table_name, server_id, row_id, column_name, 'too_long' AS reason,
       length(value)::INT AS char_count
FROM texts
WHERE length(value) > longest
UNION ALL
SELECT 'security_logs', server_id, sec_log_id, 'security_level', 'unknown_level',
       length(security_level)::INT
FROM security_logs
WHERE lower(security_level) NOT IN ('low', 'medium', 'high', 'suspicious', 'blocked')
