-- count_rows: DuckDB statement of what the query returns.
SELECT count(*) AS n FROM (SELECT DISTINCT key, time FROM metrics_1min)
