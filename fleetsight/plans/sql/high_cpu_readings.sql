SELECT * FROM server_metrics WHERE server_id = 1 AND cpu_utilization_pct > 90
