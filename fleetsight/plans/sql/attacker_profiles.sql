WITH
flagged AS (
    SELECT lower(client_ip) AS client_ip, count(*) AS flagged_events,
           count(*) FILTER (lower(security_level) = 'blocked') AS blocked_events,
           count(DISTINCT server_id) AS servers_flagged,
           min(sec_timestamp) AS first_flagged, max(sec_timestamp) AS last_flagged
    FROM security_logs
    WHERE lower(security_level) IN ('suspicious', 'blocked') AND client_ip IS NOT NULL
    GROUP BY ALL
),
traffic AS (
    SELECT lower(client_ip) AS client_ip, lower(end_point) AS path, status_code,
           count(end_point) OVER (PARTITION BY lower(client_ip), lower(end_point)) AS hits
    FROM app_logs
)
SELECT flagged.*, count(hits) AS requests, count(*) FILTER (status_code >= 400) AS request_errors,
       first(path ORDER BY hits DESC, path) AS top_end_point
FROM flagged LEFT JOIN traffic USING (client_ip)
GROUP BY ALL
