-- filter_time_range: DuckDB statement of what the query returns.
WITH cur AS (
  SELECT key, time, arg_max(agg_values, written_at) AS av, max(written_at) AS written_at
  FROM metrics_1min GROUP BY key, time
), points AS (
  SELECT key, time, av['min'] AS min_value, av['max'] AS max_value, av['avg'] AS avg_value, written_at FROM cur
)
SELECT key, time, min_value, max_value, avg_value FROM points
WHERE time > TIMESTAMPTZ '2026-03-10 00:00:00+00' AND time <= TIMESTAMPTZ '2026-03-10 06:00:00+00'
