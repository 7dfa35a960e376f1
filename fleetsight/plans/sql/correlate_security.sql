SELECT r.server_id, lower(r.client_ip) AS client_ip, r.end_point, app_timestamp, sec_timestamp,
       'High' AS security_level, e.event_type_id
FROM app_logs AS r
JOIN security_logs AS e ON r.server_id = e.server_id AND lower(r.client_ip) = lower(e.client_ip)
WHERE lower(e.security_level) = 'high'
  AND epoch_us(sec_timestamp) - epoch_us(app_timestamp) BETWEEN 0 AND 600000000
