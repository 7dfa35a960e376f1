attempts AS (
    SELECT server_id, lower(client_ip) AS client_ip, sec_timestamp, received_at,
           date_trunc('minute', sec_timestamp) AS minute_start
    FROM security_logs
    WHERE lower(security_level) IN ('suspicious', 'blocked')
      AND lower(end_point) IN ('/login', '/admin')
      AND client_ip IS NOT NULL AND sec_timestamp IS NOT NULL
)
