WITH
{{event_alerts}}
SELECT (SELECT coalesce(max(alert_id), 0) FROM stored_alerts) + row_number() OVER (
           ORDER BY detected_at, server_id, sec_log_id, details, client_ip NULLS LAST) AS alert_id,
       * EXCLUDE (sec_log_id)
FROM event_alerts
