SELECT server_id, min(end_point) AS end_point, count(*) AS hit_count
FROM app_logs
WHERE end_point IS NOT NULL
GROUP BY server_id, lower(end_point)
