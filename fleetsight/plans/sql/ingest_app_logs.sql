WITH
{{stored_requests}}
SELECT * FROM stored_requests
