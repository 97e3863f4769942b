-- rollup_bootstrap: DuckDB statement of what the query returns.
WITH cur AS (
  SELECT key, time, arg_max(agg_values, written_at) AS av, max(written_at) AS written_at
  FROM metrics_1min GROUP BY key, time
), points AS (
  SELECT key, time, av['min'] AS min_value, av['max'] AS max_value, av['avg'] AS avg_value, written_at FROM cur
)
SELECT key, (SELECT max(time) FROM points) AS time, min(min_value) AS min_value, max(max_value) AS max_value, CAST(sum(CAST(avg_value AS HUGEINT)) // count(*) AS BIGINT) AS avg_value FROM points GROUP BY key
