WITH
{{judged_rows}},
loaded AS (
    SELECT DISTINCT ON (table_name, server_id, row_id) * FROM judged_rows
    WHERE is_valid AND received_at < '2025-04-01'
    ORDER BY received_at, tie
),
kept AS (
    SELECT DISTINCT ON (table_name, server_id, row_id) *
    FROM (
        SELECT * FROM loaded WHERE event_time >= '2025-03-02'
        UNION ALL
        SELECT * FROM judged_rows WHERE is_valid AND received_at >= '2025-04-01'
    )
    ORDER BY received_at, tie
)
SELECT table_name, server_id, count(*) FILTER (fate = 'delivered') AS delivered,
       delivered - count(*) FILTER (fate <> 'delivered') AS quarantined_rows,
       count(*) FILTER (fate = 'expired') AS expired_rows,
       count(*) FILTER (fate = 'stored') AS stored_rows,
       min(event_time) FILTER (fate = 'stored') AS oldest_stored
FROM (
    SELECT *, 'delivered' AS fate FROM judged_rows
    UNION ALL SELECT *, 'expired' FROM loaded WHERE event_time < '2025-03-02'
    UNION ALL SELECT *, 'stored' FROM kept
)
WHERE table_name <> 'server_sessions'
GROUP BY table_name, server_id
