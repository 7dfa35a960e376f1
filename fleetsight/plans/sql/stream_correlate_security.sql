SELECT r.server_id, lower(r.client_ip) AS client_ip, app_log_id, r.end_point, app_timestamp,
       sec_log_id, sec_timestamp
FROM app_logs AS r
JOIN security_logs AS e ON r.server_id = e.server_id AND lower(r.client_ip) = lower(e.client_ip)
WHERE lower(security_level) = 'high'
  AND epoch_us(sec_timestamp) - epoch_us(app_timestamp) BETWEEN 0 AND 600000000
  AND abs(epoch_us(app_timestamp) - epoch_us(r.received_at)) <= 3600000000
  AND abs(epoch_us(sec_timestamp) - epoch_us(e.received_at)) <= 3600000000
