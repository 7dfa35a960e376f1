WITH
rows_as_text AS (
    SELECT 'server_sessions' AS table_name, server_id, log_id AS row_id, column_name, value
    FROM (SELECT server_id, log_id, startup::VARCHAR AS startup FROM server_sessions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (startup))
    UNION ALL
    SELECT 'server_metrics', server_id::BIGINT, metric_id::BIGINT, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM server_metrics)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (server_id, metric_id))))
    UNION ALL
    SELECT 'app_logs', server_id::BIGINT, app_log_id::BIGINT, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM app_logs)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (server_id, app_log_id))))
    UNION ALL
    SELECT 'security_logs', server_id::BIGINT, sec_log_id::BIGINT, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM security_logs)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (server_id, sec_log_id))))
    UNION ALL
    SELECT 'production_logs', server_id::BIGINT, prod_log_id::BIGINT, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM production_logs)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (server_id, prod_log_id))))
)
SELECT * EXCLUDE (value) FROM rows_as_text WHERE value IS NULL
