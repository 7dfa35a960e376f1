WITH
numbers AS (
    SELECT shard_requests AS raw,
           TRY_CAST(regexp_extract(
               COLUMNS('^(app_log_id|log_id|event_type_id|status_code)$'), '^ *(-?[0-9]+) *$', 1
           ) AS BIGINT) AS '\1',
           TRY_CAST(regexp_extract(
               app_timestamp,
               '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?) *$', 1
           ) AS TIMESTAMP) AS exact_time
    FROM shard_requests
),
typed AS (
    SELECT raw,
           TRY_CAST(regexp_extract(raw.shard_name, '^srv_([0-9]{1,18})_requests$', 1) AS BIGINT)
               AS server_id,
           app_log_id, log_id,
           CASE WHEN year(exact_time) BETWEEN 1000 AND 9998
                THEN date_trunc('second', exact_time + INTERVAL 500 MILLISECOND)
           END AS app_timestamp,
           lower(raw.client_ip) AS client_ip, upper(raw.http_method) AS http_method,
           event_type_id, raw.end_point AS end_point,
           TRY_CAST(status_code AS SMALLINT) AS status_code
    FROM numbers
)
SELECT * EXCLUDE (raw),
       concat_ws(',',
           if(raw.app_log_id IS NOT NULL AND app_log_id IS NULL, 'app_log_id', NULL),
           if(raw.log_id IS NOT NULL AND log_id IS NULL, 'log_id', NULL),
           if(raw.app_timestamp IS NOT NULL AND app_timestamp IS NULL, 'app_timestamp', NULL),
           if(raw.event_type_id IS NOT NULL AND event_type_id IS NULL, 'event_type_id', NULL),
           if(raw.status_code IS NOT NULL AND status_code IS NULL, 'status_code', NULL)
       ) AS bad_columns
FROM typed
