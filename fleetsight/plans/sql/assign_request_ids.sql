WITH
stored AS (
    SELECT server_id, max(app_log_id) AS highest
    FROM app_logs
    WHERE received_at < '2025-03-01'
    GROUP BY server_id
)
SELECT server_id,
       coalesce(highest, 0) + row_number() OVER (
           PARTITION BY server_id ORDER BY app_timestamp NULLS LAST, app_log_id, received_at
       ) AS new_id,
       app_log_id, app_timestamp, received_at
FROM app_logs LEFT JOIN stored USING (server_id)
WHERE received_at >= '2025-03-01'
