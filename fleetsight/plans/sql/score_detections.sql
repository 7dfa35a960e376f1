WITH
{{attempts}},
{{bursts}},
readings AS (SELECT * FROM server_metrics),
{{spikes}},
detections (kind, server_id, subject, happened) AS (
    SELECT 'brute_force', server_id, client_ip, first_attempt FROM bursts
    UNION
    SELECT 'spike', server_id, log_id::VARCHAR, reading_time FROM spikes
    UNION
    SELECT 'crash', server_id, log_id::VARCHAR, prod_timestamp
    FROM production_logs
    WHERE regexp_matches(lower(message), 'failure|crash|error|exception')
      AND log_id IS NOT NULL AND prod_timestamp IS NOT NULL
),
findings AS (
    SELECT *, false AS is_label FROM detections
    UNION ALL
    SELECT kind, server_id, if(kind = 'brute_force', lower(client_ip), log_id::VARCHAR),
           incident_at, true
    FROM (SELECT DISTINCT * FROM incidents)
),
compared AS (
    SELECT *, EXISTS (
        SELECT * FROM findings AS b
        WHERE b.is_label <> a.is_label AND b.kind = a.kind AND b.server_id = a.server_id
          AND b.subject = a.subject
          AND abs(epoch_us(b.happened) - epoch_us(a.happened)) <= 300000000) AS is_matched
    FROM findings AS a
)
SELECT kind,
       count(*) FILTER (is_label) AS label_count,
       count(*) FILTER (is_label AND is_matched) AS matched_labels,
       count(*) FILTER (NOT is_label) AS detection_count,
       count(*) FILTER (NOT is_label AND is_matched) AS matched_detections,
       matched_labels / nullif(label_count, 0) AS recall,
       matched_detections / nullif(detection_count, 0) AS "precision"
FROM (VALUES ('brute_force'), ('spike'), ('crash')) AS kinds (kind)
LEFT JOIN compared USING (kind)
GROUP BY kind
