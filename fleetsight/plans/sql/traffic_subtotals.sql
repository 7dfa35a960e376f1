WITH
expanded AS (
    SELECT *, unnest(['both', 'location', 'event', 'total']) AS grain
    FROM app_logs
    LEFT JOIN servers USING (server_id)
    LEFT JOIN event_types USING (event_type_id)
)
SELECT grain,
       if(grain IN ('both', 'location'), coalesce(location, '(unknown)'), '(all)') AS location,
       if(grain IN ('both', 'event'), coalesce(event_name, '(unknown)'), '(all)') AS event_name,
       count(*) AS request_count, count(*) FILTER (status_code >= 400) AS error_count,
       count(DISTINCT lower(client_ip)) AS client_count
FROM expanded
GROUP BY ALL
