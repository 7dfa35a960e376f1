graded_readings AS (
    SELECT *,
           coalesce((
               SELECT min(grade)
               FROM (VALUES (1, 700000, 1200000, 60, 80), (2, 900000, 1700000, 85, 85))
                    AS limits (grade, disk, memory, cpu, temperature)
               WHERE disk_space_usage_mb < disk AND memory_space_usage_mb < memory
                 AND cpu_utilization_pct < cpu AND temperature_c < temperature
           ), 3) AS health_grade,
           coalesce(disk_space_usage_mb >= 900000 OR memory_space_usage_mb >= 1700000
                    OR cpu_utilization_pct >= 85 OR temperature_c >= 85, false) AS overloaded
    FROM server_metrics
)
