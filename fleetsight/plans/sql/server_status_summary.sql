SELECT count(*) AS request_count, avg(status_code) AS avg_status_code
FROM app_logs
WHERE server_id = 3
