WITH
events AS (
    SELECT DISTINCT ON (server_id, sec_log_id) *, 1 + 2 * (received_at >= '2025-03-17')::INT AS phase
    FROM (
        SELECT * REPLACE (
            date_trunc('second', sec_timestamp + INTERVAL 500 MILLISECOND) AS sec_timestamp,
            lower(client_ip) AS client_ip)
        FROM security_logs SEMI JOIN servers USING (server_id)
        JOIN (VALUES ('Low'), ('Medium'), ('High'), ('Suspicious'), ('Blocked')) AS levels (level)
          ON lower(security_level) = lower(level)
    )
    WHERE COLUMNS(*) IS NOT NULL AND length(client_ip) <= 45 AND length(end_point) <= 255
    ORDER BY received_at, log_id, sec_timestamp, client_ip, level, event_type_id, end_point
),
flagged AS (SELECT * FROM events WHERE level IN ('Suspicious', 'Blocked')),
bursts AS (
    SELECT run, server_id, client_ip, count(*) AS attempts,
           strftime(min(sec_timestamp), '%Y-%m-%d %H:%M:%S') AS began,
           strftime(max(sec_timestamp), '%Y-%m-%d %H:%M:%S') AS ended
    FROM flagged JOIN (VALUES (2), (4)) AS runs (run) ON phase < run
    WHERE lower(end_point) IN ('/login', '/admin')
    GROUP BY run, server_id, client_ip, date_trunc('minute', sec_timestamp)
    HAVING attempts >= 3
    QUALIFY run = min(run) OVER (PARTITION BY server_id, client_ip, began)
),
raised AS (
    SELECT phase, server_id, sec_log_id, 'SECURITY_BLOCK' AS alert_type, client_ip,
           received_at AS detected_at,
           format('Security level {} on endpoint {} at {}',
                  level, end_point, strftime(sec_timestamp, '%Y-%m-%d %H:%M:%S')) AS details
    FROM flagged
    UNION ALL
    SELECT run, server_id, NULL, 'BRUTE_FORCE', client_ip,
           if(run = 2, TIMESTAMP '2025-03-17', TIMESTAMP '2025-04-10'),
           format('Detected {} suspicious attempts between {} and {}', attempts, began, ended)
    FROM bursts
    ANTI JOIN stored_alerts AS old
      ON old.server_id = bursts.server_id AND lower(old.client_ip) = bursts.client_ip
     AND lower(old.alert_type) = 'brute_force' AND contains(old.details, began)
)
SELECT alert_id, server_id, alert_type, client_ip, detected_at, details FROM stored_alerts
UNION ALL
SELECT (SELECT coalesce(max(alert_id), 0) FROM stored_alerts)
       + row_number() OVER (ORDER BY phase, detected_at, server_id, sec_log_id, details, client_ip),
       server_id, alert_type, client_ip, detected_at, details
FROM raised
