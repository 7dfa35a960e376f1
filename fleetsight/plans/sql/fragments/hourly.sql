hourly AS (
    SELECT server_id, date_trunc('hour', app_timestamp) AS hour_bucket,
           count(*) AS request_count, count(*) FILTER (status_code >= 400) AS error_count
    FROM app_logs
    WHERE app_timestamp IS NOT NULL
    GROUP BY ALL
)
