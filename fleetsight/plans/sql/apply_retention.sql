WITH
{{child_rows}}
SELECT table_name, server_id,
       count(*) FILTER (event_time >= '2025-03-09') AS kept_rows,
       count(*) - kept_rows AS dropped_rows,
       min(event_time) FILTER (event_time >= '2025-03-09') AS oldest_kept
FROM child_rows
GROUP BY table_name, server_id
