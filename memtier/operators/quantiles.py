"""Quantiles for any span of time from small summaries kept per pool and window.

A summary is a list of (value, number of readings). Values that make up at least
1/POINTS of their window stay as they are; the others are joined in order until
a group holds about that share, and its greatest value stands for it. A window
of up to POINTS readings is thus kept exactly.

Summaries are merged by adding up the numbers of equal values, without cutting
them again. Each window puts fewer than 2/POINTS of its readings on the wrong
side of any value, so the same holds for any number of windows together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memtier.functions.timecols import window_end
from memtier.operators.rollup import ts_literal
from memtier.operators.tiers import in_range
from memtier.schemas import MINUTE_MS

POINTS = 256


def window_summaries(readings: DataFrame, size_ms: int = MINUTE_MS, partitions: int | None = None) -> DataFrame:
    """One summary of the utilization per key and window: key, time (its end) and summary.

    The readings are dealt by window into ``partitions`` parts, once for all
    steps; more parts take less memory each.
    """
    window = ("key", "time")
    windowed = readings.select("key", window_end(F.col("ts"), size_ms).alias("time"), "v")
    dealt = windowed.repartition(partitions, *window) if partitions else windowed.repartition(*window)
    counts = dealt.groupBy(*window, "v").agg(F.count("*").alias("n"))
    inside = Window.partitionBy(*window)
    total = F.sum("n").over(inside)
    share = F.call_function("div", F.sum("n").over(inside.orderBy("v")) * POINTS, total)
    # a frequent value is a group of its own, named by itself
    frequent = F.col("n") * POINTS >= total
    return (
        counts.select(*window, "v", "n", F.when(frequent, F.col("v")).alias("alone"), F.when(~frequent, share).alias("group"))
        .groupBy(*window, "alone", "group")
        .agg(F.max("v").alias("v"), F.sum("n").alias("n"))
        .groupBy(*window)
        .agg(F.sort_array(F.collect_list(F.struct("v", "n"))).alias("summary"))
    )


def span_quantiles(stored: DataFrame, spans: Sequence[tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """Readings, median and 95th percentile per key for each span (lo, hi] of window ends.

    Takes stored summaries (key, time, summary, written_at); the latest write of
    a window counts. Both quantiles are values that were read. Values of one key
    meet in one task as numbers per distinct value, bounded by the windows.
    """
    if not spans:
        raise ValueError("no span is asked for")
    lo, hi = min(s[0] for s in spans), max(s[1] for s in spans)
    current = (
        in_range(stored, ts_literal(lo), ts_literal(hi))
        .groupBy("key", "time")
        .agg(F.max_by("summary", "written_at").alias("summary"))
    )
    asked = F.array(*(F.struct(ts_literal(a).alias("lo"), ts_literal(b).alias("hi")) for a, b in spans))
    holding = F.filter(asked, lambda s: (F.col("time") > s["lo"]) & (F.col("time") <= s["hi"]))
    group = ("lo", "hi", "key")
    values = (
        current.select("key", "summary", F.explode(holding).alias("span"))
        .select("key", "span.*", F.explode("summary").alias("value"))
        .groupBy(*group, "value.v")
        .agg(F.sum("value.n").alias("n"))
    )
    whole = Window.partitionBy(*group)
    ranked = values.withColumns({"upto": F.sum("n").over(whole.orderBy("v")), "total": F.sum("n").over(whole)})
    least = lambda percent: F.min(F.when(F.col("upto") * 100 >= F.col("total") * percent, F.col("v")))
    return ranked.groupBy(*group).agg(F.sum("n").alias("n"), least(50).alias("p50"), least(95).alias("p95"))
