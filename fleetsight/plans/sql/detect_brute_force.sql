WITH
{{attempts}},
{{bursts}},
unalerted AS (
    SELECT server_id, 'BRUTE_FORCE' AS alert_type, client_ip, TIMESTAMP '2025-04-10' AS detected_at,
           format('Detected {} suspicious attempts between {} and {}', attempt_count,
                  strftime(first_attempt, '%Y-%m-%d %H:%M:%S'),
                  strftime(last_attempt, '%Y-%m-%d %H:%M:%S')) AS details
    FROM bursts
    ANTI JOIN stored_alerts AS old
      ON old.server_id = bursts.server_id AND lower(old.client_ip) = bursts.client_ip
     AND lower(old.alert_type) = 'brute_force'
     AND contains(old.details, strftime(first_attempt, '%Y-%m-%d %H:%M:%S'))
)
SELECT (SELECT coalesce(max(alert_id), 0) FROM stored_alerts)
       + row_number() OVER (ORDER BY server_id, details, client_ip) AS alert_id, *
FROM unalerted
