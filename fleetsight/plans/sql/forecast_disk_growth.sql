WITH
readings AS (
    SELECT server_id, disk_space_usage_mb AS disk,
           (epoch_us(metric_timestamp)
            - epoch_us(max(metric_timestamp) OVER (PARTITION BY server_id))) / 864e8 AS days
    FROM server_metrics
    WHERE metric_timestamp IS NOT NULL AND disk_space_usage_mb >= 0
)
SELECT server_id, count(*) AS reading_count, regr_slope(disk, days) AS mb_per_day,
       regr_intercept(disk, days) AS fitted_mb,
       CASE WHEN fitted_mb >= 900000 THEN 0
            WHEN mb_per_day >= 1 THEN (900000 - fitted_mb) / mb_per_day END AS days_to_limit
FROM readings
GROUP BY server_id
HAVING min(days) <= -1
