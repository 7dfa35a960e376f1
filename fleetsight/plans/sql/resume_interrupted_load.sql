WITH
judged (table_name, server_id, row_id, received_at, is_valid) AS (
    SELECT 'server_metrics', server_id, metric_id, received_at,
           log_id IS NOT NULL AND metric_timestamp IS NOT NULL
           AND temperature_c BETWEEN -50 AND 150 AND cpu_utilization_pct BETWEEN 0 AND 100
           AND disk_space_usage_mb >= 0 AND memory_space_usage_mb >= 0
    FROM server_metrics
    UNION ALL
    SELECT 'app_logs', server_id, app_log_id, received_at,
           log_id IS NOT NULL AND app_timestamp IS NOT NULL AND event_type_id IS NOT NULL
           AND length(client_ip) <= 45 AND length(http_method) <= 10 AND length(end_point) <= 255
           AND status_code BETWEEN 100 AND 599
    FROM app_logs
    UNION ALL
    SELECT 'security_logs', server_id, sec_log_id, received_at,
           log_id IS NOT NULL AND sec_timestamp IS NOT NULL AND event_type_id IS NOT NULL
           AND length(client_ip) <= 45 AND length(end_point) <= 255
           AND lower(security_level) IN ('low', 'medium', 'high', 'suspicious', 'blocked')
    FROM security_logs
    UNION ALL
    SELECT 'production_logs', server_id, prod_log_id, received_at,
           log_id IS NOT NULL AND prod_timestamp IS NOT NULL AND developer_id IS NOT NULL
           AND process_id IS NOT NULL AND status_code BETWEEN 100 AND 599
           AND length(message) <= 500
    FROM production_logs
),
batched AS (
    SELECT *,
           1 + (received_at >= '2025-03-01')::INT + (received_at >= '2025-04-01')::INT AS batch_no
    FROM judged
),
stored AS (
    SELECT table_name, min(batch_no) AS batch_no
    FROM batched SEMI JOIN servers USING (server_id)
    WHERE is_valid
    GROUP BY table_name, server_id, row_id
),
expected AS (
    SELECT table_name, unnest([1, 2, 3]) AS batch_no
    FROM (VALUES ('server_metrics'), ('app_logs'), ('security_logs'), ('production_logs'))
         AS logs (table_name)
),
counted AS (
    SELECT table_name, batch_no,
           (SELECT count(*) FROM batched
            WHERE table_name = e.table_name AND batch_no = e.batch_no) AS delivered,
           (SELECT count(*) FROM stored
            WHERE table_name = e.table_name AND batch_no = e.batch_no) AS stored_rows
    FROM expected AS e
)
SELECT *, delivered - stored_rows AS quarantined_rows FROM counted
