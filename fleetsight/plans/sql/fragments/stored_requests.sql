stored_requests AS (
    SELECT DISTINCT ON (server_id, app_log_id) * EXCLUDE (received_at)
    FROM (
        SELECT * REPLACE (
            date_trunc('second', app_timestamp + INTERVAL 500 MILLISECOND) AS app_timestamp,
            lower(client_ip) AS client_ip, upper(http_method) AS http_method)
        FROM app_logs SEMI JOIN servers USING (server_id)
    )
    WHERE COLUMNS(*) IS NOT NULL AND status_code BETWEEN 100 AND 599
      AND length(client_ip) <= 45 AND length(http_method) <= 10 AND length(end_point) <= 255
    ORDER BY received_at, log_id, app_timestamp, client_ip, http_method, event_type_id, end_point,
             status_code
)
