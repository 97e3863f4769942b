"""Window statistics, numeric edges and roll-up buckets on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from memtier.functions.numbers import exact_average, exact_sum
from memtier.operators import rollup, stats, tiers
from memtier.sources.tables import partitions_for

BASE = 1704067200000  # 2024-01-01 00:00:00 UTC in ms
UTC = dt.timezone.utc


def readings(spark, rows):
    df = spark.createDataFrame(rows, "key string, off bigint, v long")
    return df.select("key", F.timestamp_millis(F.lit(BASE) + F.col("off")).alias("ts"), "v")


def window_rows(df):
    return sorted(
        (r.key, r.ms - BASE, r.min_value, r.max_value, r.avg_value)
        for r in df.select("*", F.unix_millis("time").alias("ms")).collect()
    )


SAMPLE = [
    ("Kernel", 0, 38), ("Kernel", 400, 41), ("Blob", 999, 14), ("Kernel", 1000, 10),
    ("Kernel", 29999, 99), ("Kernel", 30000, 7), ("Blob", 59999, 15), ("Kernel", 60000, 50),
]


def test_tumbling_windows_stamped_with_end(spark):
    r = readings(spark, SAMPLE)
    assert window_rows(stats.tumbling_stats(r, 30000)) == sorted([
        ("Kernel", 30000, 10, 99, 47), ("Blob", 30000, 14, 14, 14), ("Kernel", 60000, 7, 7, 7),
        ("Blob", 60000, 15, 15, 15), ("Kernel", 90000, 50, 50, 50),
    ])
    assert window_rows(stats.tumbling_stats(r, 60000)) == sorted([
        ("Kernel", 60000, 7, 99, 39), ("Blob", 60000, 14, 15, 14), ("Kernel", 120000, 50, 50, 50),
    ])


def test_multi_resolution_equals_each_size(spark):
    r = readings(spark, SAMPLE)
    multi = stats.multi_resolution_stats(r, (1000, 30000, 60000))
    for size in (1000, 30000, 60000):
        one = multi.where(F.col("resolution_ms") == size).drop("resolution_ms")
        assert window_rows(one) == window_rows(stats.tumbling_stats(r, size))


def test_numeric_edges(spark):
    rows = [("neg", 0, -3), ("neg", 1, -4), ("big", 0, 9007199254740993), ("big", 1, 9007199254740993),
            ("top", 0, 9223372036854775807), ("top", 1, 9223372036854775805), ("wide", 0, 1), ("wide", 1, 2147483648)]
    got = {r.key: (r.min_value, r.max_value, r.avg_value) for r in stats.key_stats(readings(spark, rows)).collect()}
    assert got["neg"][2] == -3
    assert got["big"][2] == 9007199254740993
    assert got["top"][2] == 9223372036854775806
    assert got["wide"][:2] == (1, 2147483648)


def test_join_stats_equals_key_stats(spark):
    r = readings(spark, SAMPLE)
    joined = stats.join_stats(stats.min_by_key(r), stats.max_by_key(r), stats.avg_by_key(r))
    assert sorted(joined.collect()) == sorted(stats.key_stats(r).collect())


def tier(spark, rows):
    data = [(k, BASE * 1000 + t * 1000, {"min": a, "max": b, "avg": c}, w) for k, t, a, b, c, w in rows]
    df = spark.createDataFrame(data, "key string, t bigint, agg_values map<string,bigint>, w bigint")
    return df.select("key", F.timestamp_micros("t").alias("time"), "agg_values", F.timestamp_micros(F.lit(BASE * 1000) + F.col("w")).alias("written_at"))


ROLL = [
    ("Kernel", 60000, 1, 99, 50, 1), ("Kernel", 120000, 10, 40, 20, 1), ("Blob", 180000, 0, 0, 0, 1),
    ("Kernel", 360000, 5, 30, 25, 1), ("Kernel", 360001, 7, 8, 7, 1), ("Kernel", 1020000, 60, 70, 65, 1),
    ("Kernel", 1320000, 2, 3, 2, 1),
]


def test_catch_up_buckets(spark):
    out = rollup.rollup_catch_up(tier(spark, ROLL), (BASE + 60000) * 1000, (BASE + 1560000) * 1000)
    assert window_rows(out) == sorted([
        ("Kernel", 360000, 5, 40, 22), ("Blob", 360000, 0, 0, 0), ("Kernel", 660000, 7, 8, 7), ("Kernel", 1260000, 60, 70, 65),
    ])


def test_bootstrap_stamps_latest_time(spark):
    out = rollup.rollup_bootstrap(tier(spark, ROLL))
    assert window_rows(out) == sorted([("Kernel", 1320000, 1, 99, 28), ("Blob", 1320000, 0, 0, 0)])


def test_rollup_average_is_unweighted(spark):
    rows = [("k", 60000, 10, 10, 10, 1), ("k", 120000, 50, 50, 50, 1)]
    out = rollup.rollup_range(tier(spark, rows), BASE * 1000, (BASE + 300000) * 1000)
    assert [r.avg_value for r in out.collect()] == [30]


def test_latest_write_wins(spark):
    rows = [("k", 60000, 1, 2, 1, 1), ("k", 60000, 5, 9, 7, 2), ("k", 60000, 5, 9, 7, 2)]
    got = tiers.current_points(tier(spark, rows)).collect()
    assert [(r.min_value, r.max_value, r.avg_value) for r in got] == [(5, 9, 7)]


def test_catch_up_rows_equal_range_per_bucket(spark):
    t = tier(spark, ROLL)
    anchor = (BASE + 60000) * 1000
    for r in rollup.rollup_catch_up(t, anchor, (BASE + 1560000) * 1000).collect():
        hi = r.time
        one = rollup.rollup_range(t, hi - dt.timedelta(minutes=5), hi).where(F.col("key") == r.key).collect()
        assert [(x.min_value, x.max_value, x.avg_value) for x in one] == [(r.min_value, r.max_value, r.avg_value)]


def test_daily_runs_match_sequential_refreshes(spark):
    """The one-pass replay equals running the refreshes one by one."""
    day = 86_400_000_000
    start = BASE * 1000
    # (key, minute offset ms, min, max, avg, written_at offset us)
    rows = [
        ("a", 60000, 1, 2, 1, 1000), ("a", 360000, 3, 4, 3, 2 * day + 5),
        ("b", 660000, 5, 6, 5, 1000), ("a", 960000, 7, 8, 7, 1000),
        ("b", 700000, 9, 9, 9, 3 * day), ("a", 1300000, 2, 2, 2, 4 * day + 7),
    ]
    t = tier(spark, rows)
    runs = [start + k * day for k in range(1, 6)]
    got = window_rows(rollup.rollup_daily_runs(t, start, runs[0], runs[-1]))
    anchor, want = start, []
    for as_of in runs:
        seen = t.where(F.col("written_at") < F.timestamp_micros(F.lit(as_of)))
        out = window_rows(rollup.rollup_catch_up(seen, anchor, as_of))
        want += out
        if out:
            anchor = max(anchor, max((BASE + r[1]) * 1000 for r in out))
    assert got == sorted(want)


def test_sums_are_exact_and_add_no_decimals(spark):
    values = [2**63 - 1, 2**63 - 1, -1, None, 5, -(2**32), 2**32 - 1]
    sums = spark.createDataFrame([(v,) for v in values] + [(-(2**63),)] * 5, "v long").agg(exact_sum(F.col("v")).alias("total"))
    assert sums.first()[0] == sum(v for v in values if v is not None) - 5 * 2**63
    assert "sum(cast" not in sums._jdf.queryExecution().optimizedPlan().toString()


def test_averages_are_exact_for_small_and_large_totals(spark):
    groups = {"a": [-7, 0], "b": [2**63 - 1] * 3, "c": [-(2**63)] * 2 + [1], "d": [2**62 - 1, 2], "e": [-(2**62), -1], "f": [None]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "key string, v long")
    found = dict(rows.groupBy("key").agg(exact_average(F.col("v"))).collect())
    toward_zero = lambda total, n: abs(total) // n * (1 if total > 0 else -1)
    assert found == {k: None if v == [None] else toward_zero(sum(v), len(v)) for k, v in groups.items()}


def test_windows_are_reduced_in_as_many_parts_as_the_rows_need(spark):
    assert partitions_for(spark.range(1001), most=20) == 51
    rows = [("d", "a", 5, 1000), ("d", "a", 8, 59000), ("e", "a", 1, 1000), ("d", "a", 3, 60000)]
    readings = spark.createDataFrame(rows, "sensor string, key string, v long, ms long").withColumn("ts", F.timestamp_millis("ms"))
    out = stats.tumbling_stats(readings, 60000, ("sensor", "key"), partitions=51)
    found = out.select("sensor", F.unix_millis("time"), "min_value", "max_value", "avg_value").collect()
    assert sorted(map(tuple, found)) == [("d", 60000, 5, 8, 6), ("d", 120000, 3, 3, 3), ("e", 60000, 1, 1, 1)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and ", 51)" in plan
