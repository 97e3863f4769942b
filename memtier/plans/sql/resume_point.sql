-- resume_point: DuckDB statement of what the query returns.
SELECT max(time) AS resume_time FROM metrics_5min
