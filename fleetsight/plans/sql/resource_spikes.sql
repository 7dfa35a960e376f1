WITH
readings AS (SELECT * FROM server_metrics),
{{spikes}}
SELECT * FROM spikes
