SELECT server_id, prod_timestamp, status_code, message, developer_id, process_id
FROM production_logs
WHERE status_code // 100 IN (4, 5)
