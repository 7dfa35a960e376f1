SELECT * FROM app_logs WHERE server_id = 2
