WITH
hundredths AS (
    SELECT server_id, log_id, unnest(['cpu', 'memory', 'disk']) AS measure,
           unnest([(cpu_utilization_pct * 100)::HUGEINT, memory_space_usage_mb::HUGEINT * 100,
                   disk_space_usage_mb::HUGEINT * 100]) AS value
    FROM server_metrics
    WHERE log_id IS NOT NULL
),
means AS (
    SELECT server_id, log_id, measure, count(*) AS entry_count,
           (sign(sum(value)) * ((2 * abs(sum(value)) + count(value)) // (2 * count(value))))
               ::DECIMAL(30, 0) * 0.01 AS mean
    FROM hundredths
    GROUP BY ALL
)
SELECT server_id, log_id, entry_count,
       (max(mean) FILTER (measure = 'cpu'))::DECIMAL(5, 2) AS avg_cpu,
       (max(mean) FILTER (measure = 'memory'))::DECIMAL(21, 2) AS avg_memory,
       (max(mean) FILTER (measure = 'disk'))::DECIMAL(21, 2) AS avg_disk
FROM means
GROUP BY ALL
