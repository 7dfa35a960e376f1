WITH
crashes AS (
    SELECT DISTINCT server_id, log_id, prod_timestamp AS crash_time
    FROM production_logs
    WHERE status_code BETWEEN 500 AND 599 AND log_id IS NOT NULL AND prod_timestamp IS NOT NULL
      AND regexp_matches(lower(message), 'failure|crash|error|exception')
)
SELECT *
FROM crashes AS c,
LATERAL (
    SELECT max(metric_timestamp) AS reading_time FROM server_metrics
    WHERE server_id = c.server_id AND log_id = c.log_id AND metric_timestamp <= crash_time
),
LATERAL (
    SELECT max(cpu_utilization_pct) AS cpu_pct, max(memory_space_usage_mb) AS memory_mb
    FROM server_metrics
    WHERE server_id = c.server_id AND log_id = c.log_id AND metric_timestamp = reading_time
),
LATERAL (
    SELECT count(*) AS recent_requests, count(*) FILTER (status_code >= 400) AS recent_errors
    FROM app_logs
    WHERE server_id = c.server_id
      AND app_timestamp BETWEEN crash_time - INTERVAL 10 MINUTE AND crash_time
),
LATERAL (
    SELECT min(startup) AS next_startup FROM server_sessions
    WHERE server_id = c.server_id AND startup > crash_time
)
