WITH
{{stored_messages}}
SELECT * FROM stored_messages
