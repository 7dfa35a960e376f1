SELECT server_id, startup::DATE AS restart_date, count(*) AS restart_count
FROM server_sessions
WHERE startup IS NOT NULL
GROUP BY ALL
HAVING restart_count > 2
