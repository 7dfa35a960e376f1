SELECT 'servers' AS table_name, count(*) AS row_count FROM servers
UNION ALL
SELECT 'event_types', count(*) FROM event_types
UNION ALL
SELECT unnest(['server_sessions', 'server_metrics', 'app_logs', 'security_logs',
               'production_logs', 'alerts', 'hourly_rollup']), 0
