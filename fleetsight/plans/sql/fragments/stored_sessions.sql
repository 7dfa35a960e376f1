stored_sessions AS (
    SELECT DISTINCT ON (server_id, log_id) * EXCLUDE (received_at)
    FROM (
        SELECT * REPLACE (
            date_trunc('second', startup + INTERVAL 500 MILLISECOND) AS startup,
            date_trunc('second', shutdown + INTERVAL 500 MILLISECOND) AS shutdown)
        FROM server_sessions SEMI JOIN servers USING (server_id)
    )
    WHERE startup IS NOT NULL AND coalesce(cost, 0) >= 0
    ORDER BY received_at, startup, shutdown NULLS LAST, cost NULLS LAST
)
