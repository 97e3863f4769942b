"""Per-key statistics: min, max, exact sum and count, integer average.

The average is the exact sum (without 64-bit overflow or floating-point rounding) divided by the count, truncated toward zero. Min and
max compare full 64-bit values. All statistics of one grouping are computed
by a single ``agg``, which Spark plans as a partial aggregate, one exchange
and a final aggregate: a key holding a third of all readings is reduced on
the map side before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memtier.functions.numbers import exact_average, exact_sum, truncating_div
from memtier.functions.timecols import window_end


def stats_aggs(
    v: str = "v", names=("min_value", "max_value", "avg_value"), average: Callable[[Column], Column] = exact_average
) -> list[Column]:
    """The three stored statistics of one group."""
    return [f(F.col(v)).alias(name) for f, name in zip((F.min, F.max, average), names, strict=True)]


def key_stats(readings: DataFrame, keys: Sequence[str] = ("key",), v: str = "v") -> DataFrame:
    """min_value, max_value and avg_value per group of ``keys``."""
    return readings.groupBy(*keys).agg(*stats_aggs(v))


def min_by_key(readings: DataFrame, key: str = "key", v: str = "v") -> DataFrame:
    return readings.groupBy(key).agg(F.min(v).alias("min_value"))


def max_by_key(readings: DataFrame, key: str = "key", v: str = "v") -> DataFrame:
    return readings.groupBy(key).agg(F.max(v).alias("max_value"))


def sum_count_by_key(readings: DataFrame, key: str = "key", v: str = "v") -> DataFrame:
    """Exact total (decimal(38,0)) and number of readings per key."""
    return readings.groupBy(key).agg(exact_sum(F.col(v)).alias("total"), F.count(v).alias("n"))


def avg_by_key(readings: DataFrame, key: str = "key", v: str = "v") -> DataFrame:
    totals = sum_count_by_key(readings, key, v)
    return totals.select(key, truncating_div(F.col("total"), F.col("n")).alias("avg_value"))


def join_stats(mins: DataFrame, maxs: DataFrame, avgs: DataFrame, key: str = "key") -> DataFrame:
    """Combines separately computed min, max and avg per key by inner joins.

    The three inputs are each one row per key; they come from one aggregate
    exchange each and are joined on the key they are already partitioned by.
    """
    return mins.join(maxs, key, "inner").join(avgs, key, "inner").select(key, "min_value", "max_value", "avg_value")


def tumbling_stats(
    readings: DataFrame, size_ms: int, keys: Sequence[str] = ("key",), partitions: int | None = None
) -> DataFrame:
    """Statistics per key over epoch-aligned windows [start, start + size), stamped with the end.

    Where most windows hold a single reading, reducing them before the shuffle
    only takes memory. Give ``partitions`` then: the readings are dealt into so
    many parts and reduced there.
    """
    windowed = readings.select(*keys, "v", window_end(F.col("ts"), size_ms).alias("time"))
    if partitions:
        windowed = windowed.repartition(partitions, *keys, "time")
    return key_stats(windowed, (*keys, "time"))


def multi_resolution_stats(readings: DataFrame, sizes_ms: Sequence[int], keys: Sequence[str] = ("key",)) -> DataFrame:
    """Statistics at several window sizes in one aggregation.

    Each reading is placed in one window per size (a tiny fan-out of
    ``len(sizes_ms)`` rows), and a single groupBy over (resolution_ms, key,
    time) computes every tier straight from the readings: one scan, one parse
    and one exchange for all tiers, and never a coarse tier from finer
    averages.
    """
    sizes = F.array(*[F.lit(int(s)).cast("bigint") for s in sizes_ms])
    tiered = readings.select(*keys, "ts", "v", F.explode(sizes).alias("resolution_ms"))
    tiered = tiered.withColumn("time", window_end(F.col("ts"), F.col("resolution_ms")))
    return key_stats(tiered, ("resolution_ms", *keys, "time"))
