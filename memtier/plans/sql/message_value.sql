-- message_value: DuckDB statement of what the query returns.
SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) kafka_partition, kafka_offset, value FROM mem_messages
