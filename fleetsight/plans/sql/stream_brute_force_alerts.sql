WITH
{{attempts}},
{{bursts}}
SELECT * FROM bursts
