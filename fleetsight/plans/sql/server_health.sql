WITH
{{graded_readings}}
SELECT server_id, metric_timestamp, disk_space_usage_mb, memory_space_usage_mb, cpu_utilization_pct,
       temperature_c, ['Good', 'Moderate', 'Bad'][health_grade] AS server_health_status
FROM graded_readings
