SELECT lower(client_ip) AS client_ip, date_trunc('hour', app_timestamp) AS hour_start,
       count(DISTINCT server_id) AS servers_accessed
FROM app_logs
WHERE client_ip IS NOT NULL
  AND app_timestamp BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 1 HOUR
GROUP BY ALL
HAVING servers_accessed >= 2
