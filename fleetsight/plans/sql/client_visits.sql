WITH
gaps AS (
    SELECT lower(client_ip) AS address, server_id, status_code, app_timestamp,
           app_timestamp - lag(app_timestamp) OVER (PARTITION BY address ORDER BY app_timestamp)
               AS gap
    FROM app_logs
    WHERE client_ip IS NOT NULL AND app_timestamp IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (
        PARTITION BY address ORDER BY app_timestamp) AS visit
    FROM gaps
)
SELECT address AS client_ip, min(app_timestamp) AS visit_start, max(app_timestamp) AS visit_end,
       count(*) AS request_count, count(*) FILTER (status_code >= 400) AS error_count,
       count(DISTINCT server_id) AS server_count
FROM numbered
GROUP BY address, visit
