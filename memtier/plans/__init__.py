"""Ready-made query plans over a folder of landed tables.

Each function takes a SparkSession and the folder holding the tables
(``mem_messages``, ``heap_snapshots``, ``metrics_1min``, ``metrics_5min``,
each ``<name>.parquet``) and returns a DataFrame.
"""
