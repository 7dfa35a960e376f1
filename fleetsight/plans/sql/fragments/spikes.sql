spikes AS (
    SELECT server_id, log_id,
           later.metric_timestamp AS reading_time,
           earlier.metric_timestamp AS previous_reading_time,
           (later.cpu_utilization_pct - earlier.cpu_utilization_pct)::DECIMAL(6, 2) AS cpu_spike,
           later.memory_space_usage_mb - earlier.memory_space_usage_mb AS mem_jump
    FROM readings AS earlier
    JOIN readings AS later USING (server_id, log_id)
    WHERE epoch_us(reading_time) - epoch_us(previous_reading_time) BETWEEN 1 AND 300000000
      AND (cpu_spike > 15 OR mem_jump > 500)
)
