WITH
{{hourly}}
SELECT h.*, s.request_count AS stored_requests, s.error_count AS stored_errors,
       if(stored_requests IS NULL, 'missing', 'stale') AS finding
FROM (SELECT * FROM hourly EXCEPT SELECT * EXCLUDE (last_refreshed) FROM stored_rollup) AS h
LEFT JOIN stored_rollup AS s USING (server_id, hour_bucket)
