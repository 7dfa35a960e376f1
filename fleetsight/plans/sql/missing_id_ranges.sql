WITH
{{child_rows}},
neighbours AS (
    SELECT *, lag(row_id) OVER (PARTITION BY table_name, server_id ORDER BY row_id) AS previous
    FROM child_rows
)
SELECT table_name, server_id, previous + 1 AS first_missing, row_id - 1 AS last_missing,
       row_id - previous - 1 AS missing_count
FROM neighbours
WHERE missing_count > 0
