SELECT server_id, prod_timestamp, message
FROM production_logs
WHERE regexp_matches(lower(message), 'failure|crash|error|exception')
