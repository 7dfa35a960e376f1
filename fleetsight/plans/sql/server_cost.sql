WITH
march AS (SELECT * FROM server_sessions WHERE date_trunc('month', startup) = '2025-03-01')
SELECT server_id, ip_address, location, sum(cost)::DECIMAL(25, 2) AS total_cost,
       count(*) AS total_sessions, min(startup) AS first_session, max(shutdown) AS last_session
FROM servers JOIN march USING (server_id)
GROUP BY ALL
