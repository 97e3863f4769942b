"""memtier: device memory telemetry on Spark.

Reads JSON device-memory messages from a topic (or its landed copy), flattens
them to one reading per memory pool, keeps min / max / integer-average
utilization per pool over tumbling windows at several resolutions, rolls the
stored 1-minute tier up into a 5-minute tier incrementally, and writes results
to tier tables, text folders, relational tables or topics.

Everything is expressed with the DataFrame, Spark SQL and Structured Streaming
APIs so Catalyst plans it; no Python runs per row.
"""

__version__ = "0.1.0"
