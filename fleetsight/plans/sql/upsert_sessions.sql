SELECT DISTINCT ON (server_id, log_id) *
FROM server_sessions
ORDER BY received_at DESC, shutdown DESC NULLS LAST, startup DESC NULLS LAST, cost DESC NULLS LAST
