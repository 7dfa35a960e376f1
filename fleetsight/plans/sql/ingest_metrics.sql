WITH
{{stored_readings}}
SELECT * FROM stored_readings
