WITH
{{stored_sessions}}
SELECT stored_sessions.*,
       greatest(last_seen, max(startup) OVER (PARTITION BY server_id)) AS server_last_seen
FROM stored_sessions
JOIN servers USING (server_id)
