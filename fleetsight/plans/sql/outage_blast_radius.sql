WITH RECURSIVE
calls AS (
    SELECT DISTINCT servers.server_id AS caller, app_logs.server_id AS callee
    FROM app_logs JOIN servers ON lower(client_ip) = lower(ip_address)
    WHERE caller <> callee
),
root AS (
    SELECT server_id
    FROM servers LEFT JOIN app_logs USING (server_id)
    GROUP BY server_id
    ORDER BY count(app_log_id) DESC, server_id
    LIMIT 1
),
chains (server_id, hops, via_server_id) AS (
    SELECT server_id, 0, NULL::BIGINT FROM root
    UNION
    SELECT caller, hops + 1, callee
    FROM chains JOIN calls ON callee = server_id
    WHERE hops < (SELECT count(*) FROM servers)
)
SELECT DISTINCT ON (server_id) * FROM chains ORDER BY hops, via_server_id
