WITH
judged AS (
    SELECT server_id, received_at,
           log_id IS NOT NULL AND app_timestamp IS NOT NULL AND event_type_id IS NOT NULL
           AND length(client_ip) <= 45 AND length(http_method) <= 10 AND length(end_point) <= 255
           AND status_code BETWEEN 100 AND 599 AND server_id IN (SELECT server_id FROM servers)
           AND count(*) OVER (PARTITION BY server_id, app_log_id ORDER BY received_at) = 1
               AS is_good
    FROM app_logs
)
SELECT server_id, received_at, count(*) AS row_count,
       count(*) FILTER (is_good IS NOT TRUE) AS bad_rows, bad_rows = 0 AS accepted
FROM judged
GROUP BY server_id, received_at
