SELECT server_id, date_trunc('hour', app_timestamp) AS hour_bucket,
       count(*) AS request_count, count(*) FILTER (status_code >= 400) AS error_count,
       min(run) AS first_run, max(run) AS last_run
FROM (
    SELECT *, CASE WHEN received_at < '2025-03-10 20:00:00' THEN 1
                   WHEN received_at < '2025-03-24 20:00:00' THEN 2 ELSE 3 END AS run
    FROM app_logs
)
WHERE app_timestamp IS NOT NULL
GROUP BY ALL
