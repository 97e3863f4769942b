"""Stored tiers: append logs of point versions, resolved to current points.

A tier table holds ``key, time, agg_values map<string,bigint>, written_at``.
A point is (key, time); it may be written many times (upserts landed as
appends) and the version with the greatest ``written_at`` is current. Rows
that repeat a version exactly are copies.

Resolution is one ``groupBy(key, time)`` whose buffers are fixed-width
(``max_by`` of a long ordered by a timestamp), so Spark keeps it in a hash
aggregate with map-side combine. Filters on ``time`` are applied before the
resolution: every version of a point shares its time, so the filter is exact
and reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memtier.functions.timecols import as_column, utc_day


def _stat(name: str) -> Column:
    return F.element_at(F.col("agg_values"), F.lit(name))


def _require(value: Column, what: str) -> Column:
    return F.when(value.isNull(), F.raise_error(F.lit(f"stored point lacks its '{what}' statistic"))).otherwise(value)


def current_points(tier: DataFrame, strict: bool = True) -> DataFrame:
    """One flat row per point: its latest version's min, max and avg.

    Columns: key, time, min_value, max_value, avg_value, written_at. With
    ``strict`` a current version that lacks a statistic fails the job, as a
    missing statistic would silently skew every roll-up built on it.
    """
    latest = F.col("written_at")
    resolved = tier.groupBy("key", "time").agg(
        F.max_by(_stat("min"), latest).alias("min_value"),
        F.max_by(_stat("max"), latest).alias("max_value"),
        F.max_by(_stat("avg"), latest).alias("avg_value"),
        F.max(latest).alias("written_at"),
    )
    if strict:
        resolved = resolved.select(
            "key",
            "time",
            _require(F.col("min_value"), "min").alias("min_value"),
            _require(F.col("max_value"), "max").alias("max_value"),
            _require(F.col("avg_value"), "avg").alias("avg_value"),
            "written_at",
        )
    return resolved


def current_versions(tier: DataFrame) -> DataFrame:
    """One row per point: the current version with all its columns as stored."""
    return tier.groupBy("key", "time").agg(
        F.max_by(F.col("agg_values"), F.col("written_at")).alias("agg_values"),
        F.max(F.col("written_at")).alias("written_at"),
    )


def in_range(tier_or_points: DataFrame, lo, hi, column: str = "time") -> DataFrame:
    """Rows with lo < time <= hi (a row at lo is out, one at hi is in).

    Where the rows have the partition column ``day``, its bounds are stated
    too, so the scan skips other days.
    """
    t, low, high = F.col(column), as_column(lo), as_column(hi)
    within = (t > low) & (t <= high)
    if column == "time" and "day" in tier_or_points.columns:
        within = within & F.col("day").between(utc_day(low), utc_day(high))
    return tier_or_points.where(within)


def unpack(points: DataFrame) -> DataFrame:
    """Flat points with the time as epoch milliseconds."""
    return points.select(
        "key", F.unix_millis(F.col("time")).alias("time_ms"), "min_value", "max_value", "avg_value"
    )


def pack(stats: DataFrame) -> DataFrame:
    """Flat statistics to the stored form: key, time, map of min, max, avg."""
    return stats.select(
        "key",
        "time",
        F.create_map(
            F.lit("min"), F.col("min_value"), F.lit("max"), F.col("max_value"), F.lit("avg"), F.col("avg_value")
        ).alias("agg_values"),
    )


def count_points(tier: DataFrame) -> DataFrame:
    """Number of distinct points (key, time); rewrites and copies count once."""
    return tier.select("key", "time").distinct().agg(F.count(F.lit(1)).alias("n"))


def latest_time(tier: DataFrame, name: str = "latest_time") -> DataFrame:
    """Greatest time over all rows; one row, null for an empty table."""
    return tier.agg(F.max("time").alias(name))


def latest_point_per_key(points: DataFrame) -> DataFrame:
    """Per key, the current point with the greatest time.

    ``max_by`` keeps this a single aggregate per key with map-side combine,
    so a hot key is reduced before the exchange rather than sorted whole.
    """
    newest = F.col("time")
    return points.groupBy("key").agg(
        F.max(newest).alias("time"),
        F.max_by("min_value", newest).alias("min_value"),
        F.max_by("max_value", newest).alias("max_value"),
        F.max_by("avg_value", newest).alias("avg_value"),
    )


def validation_failures(tier: DataFrame) -> DataFrame:
    """Current points that break a rule, with the first reason that applies.

    missing_stat    agg_values null, or min, max or avg missing or null
    min_above_max   min > max
    avg_outside     avg < min or avg > max
    unaligned_time  time not on a whole UTC minute
    """
    latest = F.col("written_at")
    cur = tier.groupBy("key", "time").agg(
        F.max_by(F.col("agg_values").isNull(), latest).alias("no_map"),
        F.max_by(_stat("min"), latest).alias("mn"),
        F.max_by(_stat("max"), latest).alias("mx"),
        F.max_by(_stat("avg"), latest).alias("av"),
    )
    mn, mx, av = F.col("mn"), F.col("mx"), F.col("av")
    reason = (
        F.when(F.col("no_map") | mn.isNull() | mx.isNull() | av.isNull(), F.lit("missing_stat"))
        .when(mn > mx, F.lit("min_above_max"))
        .when((av < mn) | (av > mx), F.lit("avg_outside"))
        .when(F.pmod(F.unix_micros(F.col("time")), F.lit(60_000_000)) != 0, F.lit("unaligned_time"))
    )
    return cur.select("key", "time", reason.alias("reason")).where(F.col("reason").isNotNull())


def with_day(tier: DataFrame) -> DataFrame:
    """Adds the UTC day of ``time``, the partition column of stored tiers."""
    return tier.withColumn("day", utc_day(F.col("time")))
