WITH
{{stored_events}}
SELECT *,
       CASE WHEN security_level IN ('Suspicious', 'Blocked') THEN
           format('Security level {} on endpoint {} at {}',
                  security_level, end_point, strftime(sec_timestamp, '%Y-%m-%d %H:%M:%S'))
       END AS alert_details
FROM stored_events
