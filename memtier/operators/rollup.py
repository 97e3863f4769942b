"""Roll the 1-minute tier up into 5-minute buckets.

Roll-up statistics of a group of stored points: least min, greatest max, and
the unweighted mean of the stored averages (sum of avg over the number of
points, exact, truncated toward zero). Sample counts are not stored, so the
mean is over points, not readings.

Buckets are (hi - size, hi] on a grid through an anchor time:
hi = anchor + ceil((t - anchor) / size) * size for t > anchor, and a bucket
is finished (emitted) only when hi < as_of. Every variant is one filtered
scan, one version resolution and one aggregate, whatever the backlog: no
loop over buckets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memtier.functions.numbers import exact_sum, truncating_div
from memtier.functions.timecols import MICROS_PER_DAY, bucket_end_after
from memtier.operators.tiers import current_points, current_versions, in_range
from memtier.schemas import ROLLUP_BUCKET_MS

BUCKET_US = ROLLUP_BUCKET_MS * 1000
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def to_micros(value) -> int:
    """A datetime (naive means UTC) or epoch microseconds, as epoch microseconds."""
    if isinstance(value, int):
        return value
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_literal(value):
    """A timestamp literal from a datetime or epoch microseconds, independent of the session zone."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def rollup_aggs() -> list:
    return [
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        exact_sum(F.col("avg_value")).alias("total"),
        F.count("avg_value").alias("n"),
    ]


def _finish(df: DataFrame, keys) -> DataFrame:
    return df.select(
        *keys, "min_value", "max_value", truncating_div(F.col("total"), F.col("n")).alias("avg_value")
    )


def rollup_bootstrap(tier: DataFrame) -> DataFrame:
    """All history folded to one row per key, stamped with the latest time of any key.

    The stamp is a scalar subquery over the same resolved points; an empty
    tier gives no rows.
    """
    points = current_points(tier)
    latest = points.select(F.max("time")).scalar()
    per_key = points.groupBy("key").agg(*rollup_aggs())
    return _finish(per_key.withColumn("time", latest), ("key", "time"))


def rollup_range(tier: DataFrame, lo, hi) -> DataFrame:
    """Points with lo < time <= hi aggregated per key into one row stamped hi."""
    points = current_points(in_range(tier, ts_literal(lo), ts_literal(hi)))
    per_key = points.groupBy("key").agg(*rollup_aggs())
    return _finish(per_key.withColumn("time", ts_literal(hi)), ("key", "time"))


def last_finished_bucket(anchor_us: int, as_of_us: int, size_us: int = BUCKET_US) -> int:
    """Greatest grid point anchor + k * size (k >= 0) strictly before as_of."""
    k = -(-(as_of_us - anchor_us) // size_us) - 1
    return anchor_us + max(k, 0) * size_us


def rollup_catch_up(tier: DataFrame, anchor, as_of, size_ms: int = ROLLUP_BUCKET_MS) -> DataFrame:
    """Every finished bucket after ``anchor`` (hi < as_of), one row per (key, hi).

    Both bounds become literal filters on ``time`` and reach the scan; empty
    buckets produce no group and so no row.
    """
    size_us = size_ms * 1000
    anchor_us, as_of_us = to_micros(anchor), to_micros(as_of)
    hi_max = last_finished_bucket(anchor_us, as_of_us, size_us)
    if hi_max <= anchor_us:
        return _empty_rollup(tier)
    points = current_points(in_range(tier, ts_literal(anchor_us), ts_literal(hi_max)))
    bucketed = points.withColumn("time", bucket_end_after(F.col("time"), F.lit(anchor_us), size_us))
    return _finish(bucketed.groupBy("key", "time").agg(*rollup_aggs()), ("key", "time"))


def _empty_rollup(tier: DataFrame) -> DataFrame:
    return rollup_range(tier, 0, 0).limit(0)


def rollup_repair(fine: DataFrame, coarse: DataFrame, first, last, size_ms: int = ROLLUP_BUCKET_MS) -> DataFrame:
    """Buckets of a coarse tier that its 1-minute points have outrun, rolled up anew.

    ``first`` and ``last`` are the least and greatest time of the coarse tier;
    buckets lie on the grid through ``first``. One is due for a key if the
    coarse tier lacks it, or if one of its current 1-minute points was written
    after it. A missing statistic fails the job if a due bucket needs it.
    """
    size_us = size_ms * 1000
    first_us, last_us = to_micros(first), to_micros(last)
    lo, hi = ts_literal(first_us), ts_literal(first_us + (last_us - first_us) // size_us * size_us)
    lacks = F.col("min_value").isNull() | F.col("max_value").isNull() | F.col("avg_value").isNull()
    buckets = (
        current_points(in_range(fine, lo, hi), strict=False)
        .withColumn("time", bucket_end_after(F.col("time"), F.lit(first_us), size_us))
        .groupBy("key", "time")
        .agg(*rollup_aggs(), F.max("written_at").alias("written_at"), F.bool_or(lacks).alias("lacks"))
    )
    rolled = in_range(coarse, lo, hi).groupBy("key", "time").agg(F.max("written_at").alias("rolled_at"))
    due = buckets.join(rolled, ["key", "time"], "left").where("rolled_at is null or written_at > rolled_at")
    failure = F.raise_error(F.lit("a stored point of a due bucket lacks a statistic"))
    return _finish(due.withColumn("n", F.when(F.col("lacks"), failure).otherwise(F.col("n"))), ("key", "time"))


def settled_buckets(
    fine: DataFrame, coarse: DataFrame, first, last, cutoff, size_ms: int = ROLLUP_BUCKET_MS
) -> DataFrame:
    """Buckets (key, time) up to ``cutoff`` that a coarse tier holds for good.

    Its current point there has every statistic and was written no earlier
    than the last write to the bucket's 1-minute points. ``first`` and
    ``last`` are the least and greatest time of the coarse tier.
    """
    size_us = size_ms * 1000
    first_us = to_micros(first)
    end = min(to_micros(last), to_micros(cutoff))
    lo, hi = ts_literal(first_us), ts_literal(first_us + max(end - first_us, 0) // size_us * size_us)
    written = (
        in_range(fine, lo, hi)
        .withColumn("time", bucket_end_after(F.col("time"), F.lit(first_us), size_us))
        .groupBy("key", "time")
        .agg(F.max("written_at").alias("last_write"))
    )
    rolled = current_points(in_range(coarse, lo, hi), strict=False).dropna(
        subset=["min_value", "max_value", "avg_value"]
    )
    return rolled.join(written, ["key", "time"]).where("last_write <= written_at").select("key", "time")


def without_buckets(fine: DataFrame, buckets: DataFrame, first, size_ms: int = ROLLUP_BUCKET_MS) -> DataFrame:
    """The current 1-minute points outside ``buckets``, as stored.

    Buckets lie on the grid through ``first``; points up to it are in none.
    """
    end = bucket_end_after(F.col("time"), F.lit(to_micros(first)), size_ms * 1000)
    points = current_versions(fine)
    gone = buckets.select(F.col("key").alias("bucket_key"), F.col("time").alias("bucket_end"))
    return points.join(gone, (F.col("key") == F.col("bucket_key")) & (end == F.col("bucket_end")), "left_anti")


def rollup_daily_runs(
    fine: DataFrame,
    anchor,
    first_run,
    last_run,
    run_every_us: int = MICROS_PER_DAY,
    size_ms: int = ROLLUP_BUCKET_MS,
) -> DataFrame:
    """Replays scheduled refreshes at first_run, first_run + every, ..., last_run.

    Run r sees only versions with written_at < as_of_r; its anchor is the
    greatest bucket emitted so far (``anchor`` before the first run); it emits
    every bucket with anchor_r < hi < as_of_r holding a visible point.

    Instead of running the refreshes one after another, each bucket's fate is
    derived in one pass. Let c(hi) be the first run with as_of > hi and
    as_of > the bucket's earliest write. A bucket is emitted, by run c(hi),
    exactly when no later bucket has a smaller c: an earlier emission of a
    later bucket would have moved the anchor past it. That is a suffix
    minimum over the bucket table, whose size is bounded by the replayed
    time span divided by the bucket size (about 5,200 rows for 18 days),
    never by the data volume; it is then broadcast against the versions.
    """
    if anchor is None:
        raise ValueError("the 5-minute tier is empty: bootstrap it before replaying refreshes")
    size_us = size_ms * 1000
    anchor_us = to_micros(anchor)
    first_us, last_us = to_micros(first_run), to_micros(last_run)
    hi_max = last_finished_bucket(anchor_us, last_us, size_us)
    rows = in_range(fine, ts_literal(anchor_us), ts_literal(hi_max)).withColumn(
        "hi", bucket_end_after(F.col("time"), F.lit(anchor_us), size_us)
    )
    first_write = rows.groupBy("hi").agg(F.min("written_at").alias("first_write"))
    # First run strictly after both the bucket end and its first write.
    seen = F.greatest(F.unix_micros("hi"), F.unix_micros("first_write"))
    steps = F.call_function("div", seen - F.lit(first_us), F.lit(run_every_us)) + F.lit(1)
    run_us = F.when(seen < F.lit(first_us), F.lit(first_us)).otherwise(F.lit(first_us) + steps * F.lit(run_every_us))
    runs = first_write.select("hi", run_us.alias("run_us")).where(F.col("run_us") <= F.lit(last_us))
    # Bounded by the replayed span / bucket size (see docstring): one partition is fine.
    later = Window.orderBy(F.col("hi").desc()).rowsBetween(Window.unboundedPreceding, -1)
    emitted = (
        runs.withColumn("later_min", F.min("run_us").over(later))
        .where(F.col("later_min").isNull() | (F.col("run_us") <= F.col("later_min")))
        .select("hi", F.timestamp_micros("run_us").alias("as_of"))
    )
    visible = rows.join(F.broadcast(emitted), "hi").where(F.col("written_at") < F.col("as_of"))
    points = current_points(visible.drop("as_of", "hi"), strict=True)
    # The bucket of a resolved point follows from its time.
    bucketed = points.withColumn("time", bucket_end_after(F.col("time"), F.lit(anchor_us), size_us))
    return _finish(bucketed.groupBy("key", "time").agg(*rollup_aggs()), ("key", "time"))
