-- explode_readings: DuckDB statement of what the query returns.
WITH msg AS (
  SELECT DISTINCT ON (snap_id) snap_id, value FROM heap_snapshots
), e AS (
  SELECT snap_id, UNNEST(range(len(value.heap_info))) AS pos, value FROM msg WHERE value.heap_info IS NOT NULL
)
SELECT snap_id, CAST(pos AS INTEGER) AS pos, value.heap_info[pos + 1].name AS name, value.heap_info[pos + 1].allocated AS allocated,
       COALESCE(value.heap_info[pos + 1].utilization, 0) AS utilization, value.heap_info[pos + 1].size AS size
FROM e WHERE value.heap_info[pos + 1] IS NOT NULL
