-- latest_time: DuckDB statement of what the query returns.
SELECT max(time) AS latest_time FROM metrics_1min
