event_alerts AS (
    SELECT server_id, sec_log_id, 'SECURITY_BLOCK' AS alert_type, lower(client_ip) AS client_ip,
           received_at AS detected_at,
           format('Security level {} on endpoint {} at {}',
                  level, end_point, strftime(sec_timestamp, '%Y-%m-%d %H:%M:%S')) AS details
    FROM security_logs
    JOIN (VALUES ('Suspicious'), ('Blocked')) AS levels (level)
      ON lower(security_level) = lower(level)
    WHERE sec_timestamp IS NOT NULL AND end_point IS NOT NULL
)
