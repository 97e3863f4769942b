"""Queries over a small folder of tables written by hand, with their results.

All messages, devices and stored points below are made up for the tests.
"""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from memtier.plans import queries, streams
from memtier.schemas import MESSAGE, TIER, TOPIC_RECORD
from memtier.session import new_run_dir

DAY = dt.datetime(2026, 3, 1)
MIN = 60_000


def at(ms):
    return DAY + dt.timedelta(milliseconds=ms)


def utc(ms):
    return at(ms).replace(tzinfo=dt.timezone.utc)


def epoch_ms(ms):
    return int(utc(0).timestamp() * 1000) + ms


def message(pools, ms, sensor=1, **more):
    """Message text with pools given as dicts."""
    header = {"sensor_id": sensor} if sensor is not None else {}
    metadata = {"ms": epoch_ms(ms)} if ms is not None else {}
    return json.dumps({"header": header, "value": {"heap_info": pools}, "metadata": metadata | more.pop("metadata", {})} | more)


def pool(name, utilization, allocated=0, size=0):
    return {"allocated": allocated, "utilization": utilization, "name": name, "size": size}


RETRIED = message([pool("kernel", 10, 100, 1000), pool("ipc", "7", 5)], 500)
CLOCKS = {"utctime": "2026-03-01T00:01:01.000000", "localtime": "2026-02-28 17:01:02.500"}
TEXTS = [  # (text, arrival in ms)
    (RETRIED, 1000),
    (RETRIED, 900),
    (message([pool("kernel", 15, 200)], 30_000), 31_000),
    (message([pool("kernel", -4, 300), None, {"utilization": 1}], 61_000, metadata=CLOCKS, trace={"a": [1, None]}, note=None), 61_500),
    (message([pool("kernel", "high")], 500), 2000),
    ("{", 3_600_000),
    (message([pool("kernel", 50)], None), 62_000),
    (message([pool("Kernel", 3)], 500, sensor=2), 4000),
    (message([pool("Kernel", 4)], 500, sensor=2), 5000),
    (message([pool("Kernel", 6)], 500, sensor=2), 6000),
    (None, 100),
]

SNAPSHOTS = [
    (1, {"slot": 1, "sensor_id": 9}, {"heap_info": [pool("päck\"et", 5), None, pool(None, 1)]}, {"ms": epoch_ms(100)}),
    (2, None, {"heap_info": [pool("päck\"et", 8), pool("päck\"et", None)]}, {"ms": epoch_ms(200), "utctime": "u"}),
    (3, None, {"heap_info": []}, None),
]


def stored(key, ms, values, written):
    return (key, utc(ms), None if values is None else dict(zip(("min", "max", "avg"), values)), utc(written))


POINTS = [
    stored("a", MIN, (9, 9, 9), 1),
    stored("a", MIN, (1, 5, 2), 2),
    stored("a", 5 * MIN, (0, 7, 5), 1),
    stored("a", 6 * MIN, (4, 4, 4), 1),
    stored("b", 11 * MIN, (1, 1, 1), 1),
]
BROKEN = [
    stored("gone", MIN, None, 1),
    stored("half", MIN, (1, 2), 1),
    stored("swapped", MIN, (5, 1, 3), 1),
    stored("far", MIN, (1, 2, 3), 1),
    stored("late", MIN + 1, (1, 2, 2), 1),
    stored("mended", MIN, (5, 1, 3), 1),
    stored("mended", MIN, (1, 5, 3), 2),
]


@pytest.fixture(scope="module")
def root(spark):
    folder = new_run_dir(spark, "tables")

    def table(name, rows, schema):
        pq.write_table(spark.createDataFrame(rows, schema).toArrow(), f"{folder}/{name}.parquet")

    records = [("t", 0, i, None, text, utc(arrival)) for i, (text, arrival) in enumerate(TEXTS)]
    table("mem_messages", records + records[2:4], TOPIC_RECORD)
    landed = "snap_id long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MESSAGE) + ", landed_at timestamp"
    snapshots = [(*row, utc(0)) for row in SNAPSHOTS]
    table("heap_snapshots", snapshots + snapshots[:1], landed)
    table("metrics_1min", POINTS + POINTS[:2], TIER)
    return folder


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(map(repr, found)))
    return sorted(found, key=repr)


def same(df, expected):
    assert rows(df) == sorted(expected, key=repr)


MINUTES = [("Kernel", at(MIN), 3, 6, 4), ("ipc", at(MIN), 7, 7, 7), ("kernel", at(MIN), 10, 15, 11), ("kernel", at(2 * MIN), -4, -4, -4)]


def test_parse_messages(spark, root):
    found = {r.kafka_offset: r for r in queries.parse_messages(spark, root).collect()}
    assert sorted(found) == [0, 1, 2, 3, 7, 8, 9]
    assert [tuple(e) for e in found[0].heap_info] == [(100, 10, "kernel", 1000), (5, 7, "ipc", 0)]
    assert (found[3].sensor_id, found[3].event_ms, found[3].utctime) == (1, epoch_ms(61_000), CLOCKS["utctime"])
    assert [e and tuple(e) for e in found[3].heap_info] == [(300, -4, "kernel", 0), None, (0, 1, None, 0)]


def test_clock_strings(spark, root):
    found = {r.kafka_offset: tuple(r)[2:] for r in queries.parse_clock_strings(spark, root).collect()}
    assert found[3] == (at(61_000), dt.datetime(2026, 2, 28, 17, 1, 2, 500_000), -420)
    assert found[0] == (None, None, None)


def test_minute_tiers(spark, root):
    same(queries.pool_stats_1min(spark, root), MINUTES)
    packed = queries.pack_metrics(spark, root).collect()
    assert {(r.key, r.time): r.agg_values for r in packed} == {(k, t): {"min": a, "max": b, "avg": c} for k, t, a, b, c in MINUTES}
    same(
        queries.allocated_stats_1min(spark, root),
        [("Kernel", at(MIN), 0, 0, 0), ("ipc", at(MIN), 5, 5, 5), ("kernel", at(MIN), 100, 200, 133), ("kernel", at(2 * MIN), 300, 300, 300)],
    )
    # by arrival, the record without an event time counts too
    same(queries.arrival_time_stats_1min(spark, root), MINUTES[:3] + [("kernel", at(2 * MIN), -4, 50, 23)])
    same(queries.pool_stats_landed_1min(spark, root), [('päck"et', at(MIN), 0, 8, 4)])


def test_monitoring(spark, root):
    same(queries.duplicate_payloads(spark, root), [(0, 1, 2, RETRIED)])
    same(queries.frozen_clock_sensors(spark, root), [(2, 3, at(500))])
    same(
        queries.rejected_summary(spark, root),
        [(at(0), "bad_number", 1), (at(0), "no_event_time", 1), (at(0), "no_name", 1), (at(0), "unparseable", 1), (at(3_600_000), "unparseable", 1)],
    )
    same(queries.approx_sensors_per_pool(spark, root), [(k, DAY.date(), 1) for k in ("Kernel", "ipc", "kernel")])


def test_quantiles_are_values_near_their_rank(spark, root):
    same(queries.event_lag_quantiles(spark, root), [(at(0), 7, 1000, 5500, 5500)])
    same(
        queries.pool_utilization_quantiles(spark, root),
        [("Kernel", DAY.date(), 3, 4, 6), ("ipc", DAY.date(), 2, 7, 7), ("kernel", DAY.date(), 4, 10, 15)],
    )


def test_landed_messages_are_encoded_and_published(spark, root):
    expected = {
        1: '{"header":{"slot":1,"sensor_id":9},"value":{"heap_info":[{"allocated":0,"utilization":5,"name":"päck\\"et","size":0},'
        'null,{"allocated":0,"utilization":1,"size":0}]},"metadata":{"ms":%d}}' % epoch_ms(100),
        2: '{"value":{"heap_info":[{"allocated":0,"utilization":8,"name":"päck\\"et","size":0},'
        '{"allocated":0,"name":"päck\\"et","size":0}]},"metadata":{"utctime":"u","ms":%d}}' % epoch_ms(200),
        3: '{"value":{"heap_info":[]}}',
    }
    same(queries.encode_messages(spark, root), expected.items())
    same(streams.publish_messages(spark, root), [(None, text) for text in expected.values()])


def test_stored_points_are_served_rebuilt_and_validated(spark, root):
    same(
        queries.metrics_sql(spark, root),
        [("a", epoch_ms(MIN), 1, 5, 2), ("a", epoch_ms(5 * MIN), 0, 7, 5), ("a", epoch_ms(6 * MIN), 4, 4, 4), ("b", epoch_ms(11 * MIN), 1, 1, 1)],
    )
    same(streams.rollup_rebuild(spark, root), [("a", at(5 * MIN), 0, 7, 3), ("a", at(10 * MIN), 4, 4, 4)])
    assert rows(queries.validate_stored_metrics(spark, root)) == []


def test_validation_names_the_first_broken_rule(spark):
    folder = new_run_dir(spark, "broken")
    pq.write_table(spark.createDataFrame(BROKEN, TIER).toArrow(), f"{folder}/metrics_1min.parquet")
    assert {r.key: r.reason for r in queries.validate_stored_metrics(spark, folder).collect()} == {
        "gone": "missing_stat", "half": "missing_stat", "swapped": "min_above_max", "far": "avg_outside", "late": "unaligned_time"
    }


STATS = "key string, time timestamp, min_value long, max_value long, avg_value long"


def test_streams_give_what_batches_give(spark, root):
    same(streams.source_stream(spark, root), [(0, i, None, text, at(arrival)) for i, (text, arrival) in enumerate(TEXTS)])
    assert rows(streams.land_messages(spark, root)) == rows(queries.parse_messages(spark, root))
    assert rows(streams.multi_tier_stream(spark, root)) == rows(queries.multi_resolution_stats(spark, root).select(
        "resolution_ms", "key", "time", "min_value", "max_value", "avg_value"
    ))
    assert rows(streams.pool_stats_stream_30s(spark, root)) == rows(queries.tumbling_stats(spark, root, 30_000))
    stored_map = {(r.key, r.time): r.agg_values for r in streams.sink_metrics_stream(spark, root).collect()}
    assert stored_map == {(k, t): {"min": a, "max": b, "avg": c} for k, t, a, b, c in MINUTES}


def test_microbatch_statistics_cover_the_batch(spark, root):
    found = streams.microbatch_stats(spark, root).collect()
    assert {(r.batch_id, r.key, r.min_value, r.max_value, r.avg_value) for r in found} == {
        (0, "Kernel", 3, 6, 4), (0, "ipc", 7, 7, 7), (0, "kernel", -4, 15, 7)
    }
    assert len({r.time for r in found}) == 1
