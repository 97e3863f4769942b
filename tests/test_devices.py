"""Queries on devices and their pools against plain loops over the same tables."""

import datetime as dt
import random
from bisect import bisect_left
from collections import defaultdict
from itertools import combinations
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from memtier.operators import charts, quantiles
from memtier.operators.messages import accepted, readings, records
from memtier.plans import queries, streams
from memtier.session import new_run_dir
from memtier.sources.topic import read_topic_stream
from memtier.streaming import jobs

HOUR = 3_600_000_000
FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def read(spark, root):
    """(sensor_id, key, v, ts in microseconds, allocated, size) of every reading."""
    found = readings(queries.topic(spark, root), ("sensor_id",), ("allocated", "size"))
    return [tuple(r) for r in found.select("sensor_id", "key", "v", F.unix_micros("ts"), "allocated", "size").collect()]


@pytest.fixture(scope="module")
def outcomes(spark, root):
    recs = records(queries.topic(spark, root), ("msg_key", "broker_ts"), None)
    return recs.select("kafka_partition", "kafka_offset", "msg_key", F.unix_micros("broker_ts"), "reason").collect()


def micros(df):
    """Rows with times as microseconds and dates as days, whatever the zone of the machine."""
    kinds = {"timestamp": F.unix_micros, "date": F.unix_date}
    return [tuple(r) for r in df.select(*(kinds.get(t, F.col)(c) for c, t in df.dtypes)).collect()]


def as_micros(time):
    return round(time.timestamp() * 1_000_000)


def expected_silences(spark, root, longest):
    recs = records(queries.topic(spark, root), ("sensor_id", "broker_ts"), None, event_time=False)
    heard, present = defaultdict(set), 0
    for sensor, at, reason in recs.select("sensor_id", F.unix_micros("broker_ts"), "reason").collect():
        present = max(present, at)
        if reason is None and sensor is not None:
            heard[sensor].add(at)
    return {
        (sensor, at, at + longest)
        for sensor, times in heard.items()
        for at, after in zip(sorted(times), [*sorted(times)[1:], present + longest + 1])
        if at + longest < min(after, present)
    }


def test_silences_in_one_run(spark, root):
    found = micros(streams.silent_device_alerts(spark, root, 24))
    expected = expected_silences(spark, root, 24 * HOUR)
    assert expected and len(found) == len(expected) and set(found) == expected


def test_silences_over_restarts_and_records_out_of_order(spark, data_dir):
    root, longest = f"{data_dir}/sf0.001", 24 * HOUR
    run = new_run_dir(spark, "restarts")
    raw = queries.topic(spark, root)
    for part in range(4):  # each start finds one more part of the topic, dealt without regard to time
        raw.where(F.pmod(F.xxhash64("kafka_offset", "kafka_partition"), F.lit(4)) == part).write.mode("append").parquet(f"{run}/topic")
        stream = read_topic_stream(spark, f"{run}/topic")
        jobs.start_silence_alerts(stream, f"{run}/heard", f"{run}/alerts", f"{run}/_checkpoint", longest).awaitTermination()
    found = micros(jobs.standing_alerts(spark, f"{run}/heard", f"{run}/alerts", longest))
    assert sorted(found) == sorted(expected_silences(spark, root, longest))


def test_healed_rejects(spark, root, outcomes):
    good = defaultdict(list)
    for partition, offset, key, at, reason in outcomes:
        if reason is None and key is not None:
            good[key].append((at, partition, offset))
    for times in good.values():
        times.sort()
    expected = []
    for partition, offset, key, at, reason in outcomes:
        if reason is not None and key is not None:
            later = good[key][bisect_left(good[key], (at + 1,)) :]
            heals = later[0] if later and later[0][0] <= at + 6 * HOUR else (None, None, None)
            expected.append((partition, offset, key, reason, at, *heals))
    found = micros(streams.healed_rejects(spark, root))
    assert expected and sorted(found) == sorted(expected)


def splits(values, min_length, penalty):
    """The best split, found by trying all."""
    n = len(values)
    best = None
    for parts in range(n):
        for cuts in combinations(range(1, n), parts):
            bounds = [0, *cuts, n]
            lengths = [b - a for a, b in zip(bounds, bounds[1:])]
            if parts and min(lengths) < min_length:
                continue
            cost = penalty * parts
            for a, b in zip(bounds, bounds[1:]):
                cost += sum(abs(v - median(values[a:b])) for v in values[a:b])
            if best is None or (cost, parts, cuts) < best:
                best = (cost, parts, cuts)
    return [0, *best[2]]


def parses(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("from_json")


def test_clock_drift(spark, root):
    recs = accepted(records(queries.topic(spark, root), ("event_ms", "broker_ts", "sensor_id"), None))
    rows = defaultdict(list)
    for sensor, ms, us in recs.where("sensor_id is not null").select("sensor_id", "event_ms", F.unix_micros("broker_ts")).collect():
        rows[sensor].append((us, ms))
    found = {r[0]: r[1:] for r in micros(queries.clock_drift(spark, root))}
    assert found.keys() == {sensor for sensor, seen in rows.items() if len({us for us, _ in seen}) > 1}
    for sensor, (first, drift, error) in found.items():
        us, ms = np.array(rows[sensor]).T
        assert first == us.min()
        x, e = (us - first) / 86_400e6, (ms * 1000 - us) / 1000
        i, j = np.triu_indices(len(x), 1)
        slopes = ((e[j] - e[i]) / np.where(x[j] == x[i], np.nan, x[j] - x[i]))[x[i] != x[j]]
        for values, result in ((slopes, drift), (e - drift * x, error)):
            near = 1e-6 * max(1, abs(result))
            assert min((values <= result + near).mean(), (values >= result - near).mean()) >= 0.49


def test_charts_keep_the_largest_triangles(spark, data_dir):
    chance = random.Random(4)
    for n, n_points, top in ((3, 3, 9), (50, 7, 9), (50, 50, 9), (101, 10, 1 << 62), (64, 3, 2)):
        xs, ys = sorted(chance.sample(range(10**6), n)), [chance.randint(-top, top) for _ in range(n)]
        kept = charts.kept_points(np.array(xs), np.array(ys), n_points)
        assert len(kept) == min(n, n_points) and kept[0] == 0 and kept[-1] == n - 1
        groups = np.array_split(np.arange(1, n - 1), n_points - 2) if n > n_points else []
        for i, group in enumerate(groups):
            after = groups[i + 1].tolist() if i + 1 < len(groups) else [n - 1]
            a, m = kept[i], len(after)
            area = lambda b: abs((m * xs[a] - sum(xs[j] for j in after)) * (ys[b] - ys[a]) - (xs[a] - xs[b]) * (sum(ys[j] for j in after) - m * ys[a]))
            assert kept[i + 1] == max(group.tolist(), key=area)
    root = f"{data_dir}/sf0.01"
    whole = {r.key: r.n for r in queries.unpack_metrics(spark, root).groupBy("key").agg(F.count("*").alias("n")).collect()}
    cut = {r.key: r.n for r in queries.chart_points(spark, root, 50).groupBy("key").agg(F.count("*").alias("n")).collect()}
    assert cut == {key: min(n, 50) for key, n in whole.items()}


def test_summaries_are_made_in_as_many_parts_as_asked(spark):
    time = dt.datetime(2026, 3, 2, 5, 0, 30, tzinfo=dt.timezone.utc)
    readings = spark.createDataFrame([("a", 5, time), ("a", 5, time), ("a", 7, time)], "key string, v long, ts timestamp")
    found = quantiles.window_summaries(readings, partitions=51)
    assert [tuple(p) for p in found.first()["summary"]] == [(5, 2), (7, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and ", 51)" in plan
