WITH
billed AS (
    SELECT DISTINCT ON (server_id, log_id) *
    FROM server_sessions JOIN servers USING (server_id)
    WHERE startup < shutdown AND cost >= 0
    ORDER BY received_at DESC, shutdown DESC, startup DESC, cost DESC
),
shares AS (
    SELECT *, epoch_us(least(shutdown, midnight + INTERVAL 1 DAY))
              - epoch_us(greatest(startup, midnight)) AS micros
    FROM (
        SELECT *, unnest(range(startup::DATE::TIMESTAMP, shutdown, INTERVAL 1 DAY)) AS midnight
        FROM billed
    )
)
SELECT location, midnight::DATE AS cost_date, count(*) AS session_count,
       sum(micros) / 3.6e9 AS server_hours,
       sum(cost::DOUBLE * micros / (epoch_us(shutdown) - epoch_us(startup))) AS total_cost
FROM shares
GROUP BY ALL
