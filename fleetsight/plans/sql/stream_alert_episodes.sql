WITH
moments AS (
    SELECT server_id, lower(client_ip) AS client_ip, sec_timestamp, count(*) AS events
    FROM security_logs
    WHERE lower(security_level) IN ('suspicious', 'blocked') AND client_ip IS NOT NULL
      AND sec_timestamp BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 1 HOUR
    GROUP BY ALL
),
gaps AS (
    SELECT *, sec_timestamp - lag(sec_timestamp) OVER (
        PARTITION BY server_id, client_ip ORDER BY sec_timestamp) AS gap
    FROM moments
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 300 SECOND) OVER (
        PARTITION BY server_id, client_ip ORDER BY sec_timestamp) AS episode
    FROM gaps
)
SELECT server_id, client_ip, min(sec_timestamp) AS first_event, max(sec_timestamp) AS last_event,
       sum(events)::BIGINT AS event_count
FROM numbered
GROUP BY server_id, client_ip, episode
