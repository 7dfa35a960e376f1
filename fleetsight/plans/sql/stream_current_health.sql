WITH
{{graded_readings}}
SELECT server_id, max(metric_timestamp) AS reading_time,
       ['Good', 'Moderate', 'Bad'][last(health_grade ORDER BY metric_timestamp, health_grade)]
           AS health_status,
       max(metric_timestamp) FILTER (health_grade = 3) AS last_bad_time
FROM graded_readings
WHERE COLUMNS(* EXCLUDE (log_id)) IS NOT NULL
GROUP BY server_id
