"""Readers: landed tables, the telemetry topic (batch or stream), stored tiers."""

from memtier.sources.tables import read_table, read_tier, table_path
from memtier.sources.topic import read_topic, read_topic_stream

__all__ = ["read_table", "read_tier", "table_path", "read_topic", "read_topic_stream"]
