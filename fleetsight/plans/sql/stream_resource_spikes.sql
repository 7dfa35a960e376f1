WITH
readings AS (
    SELECT * FROM server_metrics
    WHERE metric_timestamp BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 1 HOUR
),
{{spikes}}
SELECT * FROM spikes
