WITH
gaps AS (
    SELECT server_id, log_id,
           lag(metric_timestamp) OVER (PARTITION BY server_id, log_id ORDER BY metric_timestamp)
               AS silent_from,
           metric_timestamp AS silent_until,
           (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
    FROM server_metrics
    WHERE log_id IS NOT NULL AND metric_timestamp IS NOT NULL
)
SELECT *, (
    SELECT count(*) FROM app_logs
    WHERE server_id = gaps.server_id AND app_timestamp > silent_from
      AND app_timestamp < silent_until) AS requests_meanwhile
FROM gaps
WHERE silent_seconds > 1200
