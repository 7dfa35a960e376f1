stored_events AS (
    SELECT DISTINCT ON (server_id, sec_log_id) * EXCLUDE (received_at, level)
    FROM (
        SELECT * REPLACE (
            date_trunc('second', sec_timestamp + INTERVAL 500 MILLISECOND) AS sec_timestamp,
            lower(client_ip) AS client_ip, level AS security_level)
        FROM security_logs SEMI JOIN servers USING (server_id)
        JOIN (VALUES ('Low'), ('Medium'), ('High'), ('Suspicious'), ('Blocked')) AS levels (level)
          ON lower(security_level) = lower(level)
    )
    WHERE COLUMNS(*) IS NOT NULL AND length(client_ip) <= 45 AND length(end_point) <= 255
    ORDER BY received_at, log_id, sec_timestamp, client_ip, security_level, event_type_id, end_point
)
