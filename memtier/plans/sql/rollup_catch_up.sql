-- rollup_catch_up: DuckDB statement of what the query returns.
WITH cur AS (
  SELECT key, time, arg_max(agg_values, written_at) AS av, max(written_at) AS written_at
  FROM metrics_1min GROUP BY key, time
), points AS (
  SELECT key, time, av['min'] AS min_value, av['max'] AS max_value, av['avg'] AS avg_value, written_at FROM cur
)
, b AS (
  SELECT *, epoch_ms(TIMESTAMPTZ '2026-03-13 00:17:00+00') AS a,
         epoch_ms(time) AS t FROM points WHERE time > TIMESTAMPTZ '2026-03-13 00:17:00+00'
), bucketed AS (
  SELECT key, a + ((t - a + 299999) // 300000) * 300000 AS hi, min_value, max_value, avg_value FROM b
)
SELECT key, make_timestamp(hi * 1000) AS time, min(min_value) AS min_value, max(max_value) AS max_value, CAST(sum(CAST(avg_value AS HUGEINT)) // count(*) AS BIGINT) AS avg_value
FROM bucketed WHERE hi < epoch_ms(TIMESTAMPTZ '2026-03-31 00:00:00.001+00') GROUP BY key, hi
