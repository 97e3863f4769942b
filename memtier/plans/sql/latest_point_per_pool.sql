-- latest_point_per_pool: DuckDB statement of what the query returns.
WITH cur AS (
  SELECT key, time, arg_max(agg_values, written_at) AS av, max(written_at) AS written_at
  FROM metrics_1min GROUP BY key, time
), points AS (
  SELECT key, time, av['min'] AS min_value, av['max'] AS max_value, av['avg'] AS avg_value, written_at FROM cur
)
SELECT key, max(time) AS time, arg_max(min_value, time) AS min_value, arg_max(max_value, time) AS max_value, arg_max(avg_value, time) AS avg_value FROM points GROUP BY key
