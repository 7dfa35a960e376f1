WITH
{{judged_rows}},
staged AS (
    SELECT *,
           1 + (received_at >= '2025-03-08')::INT + (received_at >= '2025-03-24')::INT AS stage,
           count(*) OVER (PARTITION BY table_name, server_id, row_id ORDER BY received_at) = 1
               AS came_first
    FROM judged_rows
),
eligible AS (
    SELECT * FROM staged
    QUALIFY is_valid AND (stage > 1 OR bool_and(is_valid AND came_first)
                                       OVER (PARTITION BY table_name, server_id, received_at))
),
kept AS (
    SELECT DISTINCT ON (table_name, server_id, row_id) * FROM eligible ORDER BY received_at, tie
)
SELECT s.stage, s.server_id,
       greatest(s.last_seen, max(event_time) FILTER (table_name = 'server_sessions')) AS last_seen,
       count(*) FILTER (table_name = 'server_sessions') AS sessions,
       count(*) FILTER (table_name = 'app_logs') AS requests,
       count(*) FILTER (table_name = 'app_logs' AND is_flagged) AS request_errors,
       count(DISTINCT date_trunc('hour', event_time)) FILTER (table_name = 'app_logs') AS rollup_hours,
       count(*) FILTER (table_name = 'security_logs' AND is_flagged) AS block_alerts
FROM (SELECT *, unnest([1, 2, 3]) AS stage FROM servers) AS s
LEFT JOIN kept ON kept.server_id = s.server_id AND kept.stage <= s.stage
GROUP BY s.stage, s.server_id, s.last_seen
