WITH
signed AS (
    SELECT *, trim(regexp_replace(regexp_replace(
        lower(split_part(message, chr(10), 1)), '[a-z0-9]*[0-9][a-z0-9]*', '#', 'g'),
        '[ \t]+', ' ', 'g'), ' ') AS signature
    FROM production_logs
    WHERE status_code BETWEEN 400 AND 599 AND message IS NOT NULL
)
SELECT signature, count(*) AS occurrences, count(DISTINCT server_id) AS server_count,
       min(prod_timestamp) AS first_seen, max(prod_timestamp) AS last_seen,
       first(developer_id ORDER BY owned DESC, developer_id) AS top_developer_id
FROM (
    SELECT *, count(developer_id) OVER (PARTITION BY signature, developer_id) AS owned FROM signed
)
GROUP BY signature
