stored_messages AS (
    SELECT DISTINCT ON (server_id, prod_log_id) * EXCLUDE (received_at)
    FROM (
        SELECT * REPLACE (
            date_trunc('second', prod_timestamp + INTERVAL 500 MILLISECOND) AS prod_timestamp)
        FROM production_logs SEMI JOIN servers USING (server_id)
    )
    WHERE COLUMNS(*) IS NOT NULL AND status_code BETWEEN 100 AND 599 AND length(message) <= 500
    ORDER BY received_at, log_id, prod_timestamp, developer_id, process_id, status_code, message
)
