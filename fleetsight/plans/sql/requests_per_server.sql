SELECT server_id, count(*) AS request_count FROM app_logs GROUP BY ALL
