WITH
{{graded_readings}},
times AS (
    SELECT server_id, log_id, metric_timestamp AS read_at, bool_or(overloaded) AS overloaded
    FROM graded_readings
    WHERE log_id IS NOT NULL AND metric_timestamp IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *, count(*) FILTER (NOT overloaded) OVER session AS run,
           lead(read_at) OVER session AS next_read_at
    FROM times
    WINDOW session AS (PARTITION BY server_id, log_id ORDER BY read_at)
)
SELECT server_id, log_id, min(read_at) AS first_time, max(read_at) AS last_time,
       count(*) AS time_count, last(next_read_at ORDER BY read_at) AS recovered_at
FROM runs
WHERE overloaded
GROUP BY server_id, log_id, run
