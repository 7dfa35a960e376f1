WITH
hours AS (
    SELECT server_id, hour(app_timestamp)::INT AS hour_of_day, count(*) AS total_requests
    FROM app_logs
    WHERE app_timestamp IS NOT NULL
    GROUP BY ALL
),
-- Deviations from the mean, times the number of hours so that they stay whole.
deviations AS (
    SELECT *, count(*) OVER server AS n,
           total_requests * n - sum(total_requests) OVER server AS deviation
    FROM hours
    WINDOW server AS (PARTITION BY server_id)
)
SELECT server_id, hour_of_day, total_requests,
       ['Night', 'Morning', 'Afternoon', 'Evening'][1 + hour_of_day // 6] AS time_period,
       if(deviation >= 0 AND n * deviation * deviation
                             >= 4 * sum(deviation * deviation) OVER (PARTITION BY server_id),
          'Peak', 'Normal') AS traffic_status
FROM deviations
