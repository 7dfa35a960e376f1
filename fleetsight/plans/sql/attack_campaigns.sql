WITH RECURSIVE
{{attempts}},
{{bursts}},
links AS (
    SELECT DISTINCT a.client_ip AS one, b.client_ip AS other
    FROM bursts AS a
    JOIN bursts AS b
      ON a.server_id = b.server_id
     AND date_trunc('hour', a.minute_start) = date_trunc('hour', b.minute_start)
),
reachable (client_ip, reached) AS (
    SELECT * FROM links
    UNION
    SELECT client_ip, other FROM reachable JOIN links ON reached = one
)
SELECT client_ip, min(reached) AS campaign, count(*) AS campaign_size,
       (SELECT count(*) FROM bursts WHERE client_ip = reachable.client_ip) AS burst_count
FROM reachable
GROUP BY client_ip
