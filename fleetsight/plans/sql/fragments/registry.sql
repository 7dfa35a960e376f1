eligible AS (
    SELECT *, row_number() OVER (
        ORDER BY received_at, server_id, ip_address, log_format, location) AS turn
    FROM (SELECT DISTINCT * FROM new_servers)
    WHERE server_id IS NOT NULL
      AND length(ip_address) <= 45 AND length(log_format) <= 50 AND length(location) <= 100
      AND server_id NOT IN (SELECT server_id FROM servers)
      AND lower(ip_address) NOT IN (SELECT lower(ip_address) FROM servers)
),
registry AS (
    SELECT *, false AS is_new FROM servers
    UNION ALL
    SELECT server_id, ip_address, log_format, location, NULL, true
    FROM eligible AS a
    WHERE NOT EXISTS (
        SELECT * FROM eligible AS b
        WHERE b.turn < a.turn
          AND (b.server_id = a.server_id OR lower(b.ip_address) = lower(a.ip_address)))
)
