WITH
{{event_alerts}}
SELECT * FROM event_alerts
