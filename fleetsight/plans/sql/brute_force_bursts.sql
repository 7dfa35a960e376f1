WITH
{{attempts}},
{{bursts}}
SELECT * EXCLUDE (minute_start) FROM bursts
