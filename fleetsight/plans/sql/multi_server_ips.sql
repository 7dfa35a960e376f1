SELECT lower(client_ip) AS client_ip, date_trunc('hour', app_timestamp)::VARCHAR AS hour_window,
       count(DISTINCT server_id) AS servers_accessed
FROM app_logs
WHERE client_ip IS NOT NULL AND app_timestamp IS NOT NULL
GROUP BY ALL
HAVING servers_accessed >= 2
