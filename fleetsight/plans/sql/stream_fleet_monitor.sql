WITH
{{stored_sessions}},
{{stored_requests}},
{{stored_events}},
{{fleet_status}}
SELECT * FROM fleet_status
