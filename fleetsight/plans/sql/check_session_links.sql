WITH
{{child_rows}}
SELECT table_name, server_id, row_id, log_id
FROM child_rows ANTI JOIN server_sessions USING (server_id, log_id)
