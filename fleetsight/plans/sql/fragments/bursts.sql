bursts AS (
    SELECT server_id, client_ip, minute_start, count(*) AS attempt_count,
           min(sec_timestamp) AS first_attempt, max(sec_timestamp) AS last_attempt
    FROM attempts
    GROUP BY ALL
    HAVING attempt_count >= 3
)
