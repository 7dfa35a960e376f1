WITH
{{hourly}}
SELECT h.*, sum(b.request_count)::BIGINT AS baseline_requests,
       sum(b.error_count)::BIGINT AS baseline_errors
FROM hourly AS h
JOIN hourly AS b
  ON b.server_id = h.server_id AND date_diff('hour', b.hour_bucket, h.hour_bucket) BETWEEN 1 AND 168
WHERE h.error_count >= 5
GROUP BY ALL
HAVING baseline_requests >= 20
   AND h.error_count * baseline_requests >= 3 * baseline_errors * h.request_count
