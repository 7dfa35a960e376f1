WITH
{{attempts}},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY server_id, client_ip, minute_start) AS in_minute,
           count(*) OVER (
               PARTITION BY server_id, client_ip ORDER BY epoch_us(sec_timestamp)
               RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS recent
    FROM attempts
)
SELECT server_id, client_ip, max(recent) AS peak_attempts,
       min(sec_timestamp) FILTER (recent >= 3) AS first_reached,
       max(in_minute) < 3 AS missed_by_calendar
FROM counted
GROUP BY ALL
HAVING peak_attempts >= 3
