WITH
{{attempts}},
{{bursts}},
signins AS (
    SELECT DISTINCT server_id, lower(client_ip) AS client_ip, app_timestamp AS signin_time
    FROM app_logs
    WHERE status_code BETWEEN 200 AND 299 AND lower(end_point) IN ('/login', '/admin')
)
SELECT server_id, client_ip, signin_time, count(*) AS burst_count,
       sum(attempt_count)::BIGINT AS attempt_count, min(first_attempt) AS first_attempt
FROM signins JOIN bursts USING (server_id, client_ip)
WHERE signin_time BETWEEN bursts.first_attempt AND last_attempt + INTERVAL 10 MINUTE
GROUP BY ALL
