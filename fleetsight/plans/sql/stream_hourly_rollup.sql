WITH
{{hourly}}
SELECT * FROM hourly
UNION ALL
SELECT * EXCLUDE (last_refreshed) FROM stored_rollup ANTI JOIN hourly USING (server_id, hour_bucket)
