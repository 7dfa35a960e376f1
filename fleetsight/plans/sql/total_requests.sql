SELECT count(*) AS request_count FROM app_logs
