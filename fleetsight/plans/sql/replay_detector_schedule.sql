WITH
{{attempts}},
runs AS (
    SELECT DISTINCT server_id, client_ip, minute_start,
           time_bucket(INTERVAL 5 MINUTE, received_at - INTERVAL 1 MICROSECOND)
               + INTERVAL 5 MINUTE AS detected_at
    FROM attempts
),
seen AS (
    SELECT server_id, client_ip, detected_at, count(*) AS attempt_count,
           strftime(min(sec_timestamp), '%Y-%m-%d %H:%M:%S') AS began,
           strftime(max(sec_timestamp), '%Y-%m-%d %H:%M:%S') AS ended
    FROM runs JOIN attempts USING (server_id, client_ip, minute_start)
    WHERE received_at <= detected_at
    GROUP BY server_id, client_ip, minute_start, detected_at
    HAVING attempt_count >= 3
)
SELECT server_id, client_ip, detected_at,
       format('Detected {} suspicious attempts between {} and {}', attempt_count, began, ended)
           AS details
FROM seen
QUALIFY detected_at = min(detected_at) OVER (PARTITION BY server_id, client_ip, began)
