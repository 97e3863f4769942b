-- avg_by_key: DuckDB statement of what the query returns.
WITH rec AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) kafka_partition, kafka_offset, value, broker_ts
  FROM mem_messages
), obj AS (
  SELECT kafka_partition, kafka_offset, broker_ts, CAST(value AS JSON) AS j
  FROM rec
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
), acc AS (
  SELECT * FROM obj
  WHERE json_type(j, '$.value') = 'OBJECT'
    AND len(list_filter(json_extract(j, '$.value.heap_info[*].utilization'),
            lambda x: json_type(x) = 'VARCHAR' AND TRY_CAST(json_extract_string(x, '$') AS DECIMAL(38,18)) IS NULL)) = 0
    AND json_type(j, '$.metadata.ms') IN ('BIGINT', 'UBIGINT')
), elem AS (
  SELECT kafka_partition, kafka_offset, broker_ts, j,
         CAST(json_extract(j, '$.metadata.ms') AS BIGINT) AS ms,
         UNNEST(range(CAST(json_array_length(j, '$.value.heap_info') AS BIGINT))) AS pos
  FROM acc
), readings AS (
  SELECT kafka_partition, kafka_offset, CAST(pos AS INTEGER) AS pos,
         json_extract_string(j, '$.value.heap_info[' || pos || '].name') AS key,
         COALESCE(CAST(trunc(TRY_CAST(json_extract_string(j, '$.value.heap_info[' || pos || '].utilization') AS DECIMAL(38,18))) AS BIGINT), 0) AS v,
         epoch_ms(ms) AS ts, ms, broker_ts,
         TRY_CAST(json_extract(j, '$.header.sensor_id') AS BIGINT) AS sensor_id
  FROM elem
  WHERE json_type(j, '$.value.heap_info[' || pos || ']') = 'OBJECT'
    AND json_extract_string(j, '$.value.heap_info[' || pos || '].name') IS NOT NULL
)
SELECT key, CAST(sum(CAST(v AS HUGEINT)) // count(*) AS BIGINT) AS avg_value FROM readings GROUP BY key
