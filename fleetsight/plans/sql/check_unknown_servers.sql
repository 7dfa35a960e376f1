WITH
{{child_rows}},
all_rows AS (
    SELECT table_name, server_id, received_at FROM child_rows
    UNION ALL
    SELECT 'server_sessions', server_id, received_at FROM server_sessions
)
SELECT table_name, server_id, count(*) AS row_count,
       min(received_at) AS first_received, max(received_at) AS last_received,
       EXISTS (SELECT * FROM new_servers WHERE server_id = all_rows.server_id) AS has_applied
FROM all_rows ANTI JOIN servers USING (server_id)
GROUP BY table_name, server_id
