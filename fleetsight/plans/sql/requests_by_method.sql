SELECT * FROM app_logs WHERE server_id = 2 AND upper(http_method) = 'GET'
