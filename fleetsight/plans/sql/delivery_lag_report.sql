WITH
{{child_rows}}
SELECT table_name, server_id, count(*) AS row_count, count(*) FILTER (lag < 0) AS early_rows,
       count(*) FILTER (lag > 300) AS over_5_minutes, count(*) FILTER (lag > 3600) AS over_1_hour,
       count(*) FILTER (lag > 86400) AS over_1_day, max(lag) AS max_lag_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS lag FROM child_rows)
WHERE event_time IS NOT NULL
GROUP BY ALL
