SELECT lower(client_ip) AS client_ip, count(*) AS approx_requests
FROM app_logs
WHERE client_ip IS NOT NULL
GROUP BY ALL
HAVING approx_requests * 500 >= (SELECT count(client_ip) FROM app_logs)
