SELECT server_id, avg(trunc(micros / 1e6)) / 3600 AS avg_uptime_hours
FROM (SELECT server_id, epoch_us(shutdown) - epoch_us(startup) AS micros FROM server_sessions)
WHERE micros IS NOT NULL
GROUP BY ALL
