SELECT * REPLACE (
    greatest(last_seen, (SELECT max(startup) FROM server_sessions WHERE server_id = s.server_id))
        AS last_seen)
FROM servers AS s
