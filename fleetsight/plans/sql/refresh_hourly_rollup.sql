WITH
{{hourly}}
SELECT *, TIMESTAMP '2025-04-10' AS last_refreshed FROM hourly
UNION ALL
SELECT * FROM stored_rollup ANTI JOIN hourly USING (server_id, hour_bucket)
