"""Typed landed messages (one row per message, declared schema)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memtier.functions.timecols import millis_to_ts


def messages(snapshots: DataFrame, columns=("header", "value", "metadata")) -> DataFrame:
    """One row per snap_id (replayed copies of a landing count once)."""
    return snapshots.select("snap_id", *columns).dropDuplicates(["snap_id"])


def pool_rows(snapshots: DataFrame) -> DataFrame:
    """One row per non-null pool element, with its 0-based pos; utilization null read as 0."""
    msgs = messages(snapshots, ("value",))
    exploded = msgs.select("snap_id", F.posexplode_outer("value.heap_info").alias("pos", "_p"))
    return exploded.where(F.col("_p").isNotNull()).select(
        "snap_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("_p.name").alias("name"),
        F.col("_p.allocated").alias("allocated"),
        F.coalesce(F.col("_p.utilization"), F.lit(0)).alias("utilization"),
        F.col("_p.size").alias("size"),
    )


def landed_readings(snapshots: DataFrame) -> DataFrame:
    """Keyed readings of landed messages that carry an event time: key, v, ts."""
    msgs = messages(snapshots, ("value", "metadata"))
    exploded = msgs.select(
        "snap_id", F.col("metadata.ms").alias("ms"), F.posexplode_outer("value.heap_info").alias("pos", "_p")
    )
    return exploded.where(F.col("_p").isNotNull() & F.col("_p.name").isNotNull() & F.col("ms").isNotNull()).select(
        "snap_id",
        "pos",
        F.col("_p.name").alias("key"),
        F.coalesce(F.col("_p.utilization"), F.lit(0)).alias("v"),
        millis_to_ts(F.col("ms")).alias("ts"),
    )


def encode(snapshots: DataFrame) -> DataFrame:
    """Each message as compact JSON in declared member order, null members omitted.

    A null list element is written as null and an empty list as []; strings
    are written as UTF-8 with only quote, backslash and control characters
    escaped.
    """
    msgs = messages(snapshots)
    return msgs.select("snap_id", F.to_json(F.struct("header", "value", "metadata")).alias("json"))
