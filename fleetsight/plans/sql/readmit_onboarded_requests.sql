WITH
{{registry}}
-- What a store with only the new servers in its registry would hold.
SELECT * FROM (
WITH
servers AS (SELECT * FROM registry WHERE is_new),
{{stored_requests}}
SELECT * FROM stored_requests
)
