stored_readings AS (
    SELECT DISTINCT ON (server_id, metric_id) * EXCLUDE (received_at)
    FROM (
        SELECT * REPLACE (
            date_trunc('second', metric_timestamp + INTERVAL 500 MILLISECOND) AS metric_timestamp)
        FROM server_metrics SEMI JOIN servers USING (server_id)
    )
    WHERE COLUMNS(*) IS NOT NULL
      AND temperature_c BETWEEN -50 AND 150 AND cpu_utilization_pct BETWEEN 0 AND 100
      AND disk_space_usage_mb >= 0 AND memory_space_usage_mb >= 0
    ORDER BY received_at, log_id, metric_timestamp, temperature_c, disk_space_usage_mb,
             memory_space_usage_mb, cpu_utilization_pct
)
