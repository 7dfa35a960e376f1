SELECT server_id, greatest(any_value(last_seen), max(startup)) AS last_seen
FROM servers LEFT JOIN server_sessions USING (server_id)
GROUP BY server_id
