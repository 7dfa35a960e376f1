WITH
up AS (
    SELECT server_id, startup, shutdown
    FROM server_sessions
    WHERE startup < shutdown AND startup < '2025-04-01' AND shutdown > '2025-03-01'
),
-- An outage can begin only at the start of the month or at the end of a session.
candidates AS (
    SELECT server_id, TIMESTAMP '2025-03-01' AS began FROM servers
    UNION
    SELECT server_id, shutdown FROM up WHERE shutdown < '2025-04-01'
),
outages AS (
    SELECT server_id,
           epoch_us((SELECT coalesce(min(startup), TIMESTAMP '2025-04-01') FROM up
                     WHERE server_id = c.server_id AND startup > began)) - epoch_us(began) AS micros
    FROM candidates AS c
    WHERE NOT EXISTS (
        SELECT * FROM up WHERE server_id = c.server_id AND startup <= began AND shutdown > began)
)
SELECT server_id, (2678400000000 - coalesce(sum(micros), 0)) / 1e6 AS up_seconds,
       up_seconds / 2678400 AS availability, count(micros) AS down_periods,
       coalesce(max(micros), 0) / 1e6 AS longest_down_seconds
FROM servers LEFT JOIN outages USING (server_id)
GROUP BY server_id
