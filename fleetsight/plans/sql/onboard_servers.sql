WITH
{{registry}}
SELECT *, (SELECT count(*) FROM app_logs WHERE server_id = registry.server_id) AS request_count
FROM registry
