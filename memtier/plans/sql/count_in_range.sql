-- count_in_range: DuckDB statement of what the query returns.
SELECT count(*) AS n FROM (SELECT DISTINCT key, time FROM metrics_1min
  WHERE time > TIMESTAMPTZ '2026-03-10 00:00:00+00' AND time <= TIMESTAMPTZ '2026-03-10 06:00:00+00')
