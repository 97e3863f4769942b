"""Jobs on new, empty and replayed input."""

import datetime as dt
import glob
import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from memtier.operators import messages, tiers
from memtier.plans import jobs, streams
from memtier.schemas import QUARANTINE, READING, TIER, TOPIC_RECORD
from memtier.session import new_run_dir
from memtier.sources.tables import ConnectorTable, read_tier
from memtier.sources.topic import read_topic_stream
from memtier.streaming import jobs as sj

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
POINT = "key string, time timestamp, min_value long, max_value long, avg_value long"


def record(offset, pools, ms=0):
    """A topic record made up for the test."""
    pools = ",".join(f'{{"name":"{name}","utilization":{value}}}' for name, value in pools)
    text = f'{{"header":{{"sensor_id":1}},"value":{{"heap_info":[{pools}]}},"metadata":{{"ms":{ms}}}}}'
    return ("t", 0, offset, None, text, START)


@pytest.fixture
def run(spark):
    return new_run_dir(spark, f"test-{uuid.uuid4().hex[:6]}")


def test_oversized_number_rejects_its_element_only(spark):
    raw = spark.createDataFrame([record(1, [("a", 5), ("b", "9" * 30)])], TOPIC_RECORD)
    assert [(r.key, r.v) for r in messages.readings(raw).collect()] == [("a", 5)]
    assert [(r.pos, r.reason) for r in messages.rejects(raw).collect()] == [(1, "bad_number")]


@pytest.mark.parametrize("job", ["source_stream", "land_messages", "microbatch_stats", "console_preview", "text_export", "pool_stats_stream_1s"])
def test_empty_topic_gives_no_rows(spark, run, job):
    pq.write_table(spark.createDataFrame([], TOPIC_RECORD).toArrow(), f"{run}/mem_messages.parquet")
    assert getattr(streams, job)(spark, run).count() == 0


def in_batches(spark, run, groups):
    for group in groups:
        spark.createDataFrame(group, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(f"{run}/topic")
    return read_topic_stream(spark, f"{run}/topic", max_files_per_trigger=1)


def test_console_preview_survives_several_batches(spark, run):
    stream = in_batches(spark, run, [[record(i, [("a", i)], i * 60000)] for i in range(3)])
    sj.start_console_preview(stream, f"{run}/checkpoint").awaitTermination()


def test_new_checkpoint_exports_all_lines_again(spark, run):
    stream = in_batches(spark, run, [[record(i, [("a", i)])] for i in range(2)])
    for attempt in range(2):
        sj.start_text_export(stream, f"{run}/out{attempt}/lines", f"{run}/checkpoint{attempt}").awaitTermination()
        lines = [r.value for r in spark.read.text(f"{run}/out{attempt}/lines_*").collect()]
        assert sorted(lines) == ["(a,0)", "(a,1)"]


def test_on_time_readings_survive_the_watermark(spark, run):
    groups = [[record(i, [("a", i)], ms)] for i, ms in enumerate((1000, 61_000, 35_000, 92_000, 65_000))]
    paths = {1000: f"{run}/1s", 60000: f"{run}/1min"}
    sj.start_tier_stream(in_batches(spark, run, groups), paths, f"{run}/checkpoint", watermark_delay="30 seconds").awaitTermination()
    assert read_tier(spark, paths[1000]).select(F.count_distinct("time")).first()[0] == 5
    assert set(TIER.fieldNames()) <= set(read_tier(spark, paths[1000]).columns)


def test_replayed_batch_is_exported_once(spark, run):
    stream = in_batches(spark, run, [[record(i, [("a", i)])] for i in range(2)])
    for _ in range(2):
        sj.start_text_export(stream, f"{run}/out/lines", f"{run}/checkpoint").awaitTermination()
        assert sorted(r.value for r in spark.read.text(f"{run}/out/lines_*").collect()) == ["(a,0)", "(a,1)"]
        # as after a crash before the last batch was committed
        for name in ("1", ".1.crc"):
            os.remove(f"{run}/checkpoint/commits/{name}")


def minute(m):
    return START + dt.timedelta(minutes=m)


def test_replay_wins_readings_back_once(spark, run):
    # broken messages made up for the test
    heap = '"value":{"heap_info":[{"name":"a","utilization":5},null,{"name":"b","utilization":"high"},{"utilization":1}]}'
    texts = [
        f'{{{heap},"metadata":{{"ms":7}}}}',
        f'{{{heap},"metadata":{{"ms":"x","utctime":"2026-03-01T00:00:01.234567"}}}}',
        f'{{{heap},"metadata":{{}}}}',
        "{",
        '{"value":{"heap_info":[{"name":"kept","utilization":1}]},"metadata":{"ms":7}}',
    ]
    raw = spark.createDataFrame([("t", 0, i, None, t, START) for i, t in enumerate(texts)], TOPIC_RECORD)
    messages.rejects(raw, ("value", "broker_ts")).write.parquet(f"{run}/held")
    for attempt in range(2):
        jobs.replay_quarantine(spark, f"{run}/held", f"{run}/readings", f"{run}/left{attempt}")
        won = spark.read.schema(READING).parquet(f"{run}/readings").collect()
        assert sorted((r.kafka_offset, r.pos, r.key, r.v, r.ts.microsecond) for r in won) == [
            (0, 0, "a", 5, 7000), (1, 0, "a", 5, 234000)
        ]
        left = spark.read.schema(QUARANTINE).parquet(f"{run}/left{attempt}").collect()
        assert {(r.kafka_offset, r.pos, r.reason) for r in left} == {
            (0, 2, "bad_number"), (0, 3, "no_name"), (1, 2, "bad_number"), (1, 3, "no_name"),
            (2, None, "no_event_time"), (3, None, "unparseable"),
        }


def test_stream_command_keeps_each_tier_and_a_quarantine(spark, run):
    rows = [record(i, [("a", i)], i * 20_000) for i in range(6)] + [("t", 0, 9, None, "broken", START)]
    in_batches(spark, run, [rows])
    tier_paths = {1000: f"{run}/1s", 60000: f"{run}/1min"}
    jobs.run_stream(spark, tier_paths, f"{run}/checkpoint", topic=f"{run}/topic", quarantine=f"{run}/quarantine")
    assert [tiers.count_points(read_tier(spark, p)).first()[0] for p in tier_paths.values()] == [6, 2]
    assert [r.reason for r in spark.read.parquet(f"{run}/quarantine").collect()] == ["unparseable"]


def settled_by_hand(fine, coarse, cutoff):
    """The 1-minute points that stay, found one by one."""
    def current(rows):
        newest = {}
        for r in sorted(rows, key=lambda r: r["written_at"]):
            newest[r["key"], r["time"]] = (dict(r["agg_values"] or ()), r["written_at"], r["agg_values"])
        return newest

    points, rolled = current(fine), current(coarse)
    if not rolled:
        return points
    first, last, size = min(t for _, t in rolled), max(t for _, t in rolled), dt.timedelta(minutes=5)
    buckets = {}
    for key, time in points:
        if time > first:
            buckets.setdefault((key, first + -(-(time - first) // size) * size), []).append((key, time))
    for bucket, members in buckets.items():
        stats, rolled_at, _ = rolled.get(bucket, ({}, None, None))
        complete = all(stats.get(s) is not None for s in ("min", "max", "avg"))
        if bucket[1] <= min(last, cutoff) and complete and all(points[m][1] <= rolled_at for m in members):
            for m in members:
                del points[m]
    return points


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_retention_removes_only_points_of_settled_buckets(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    fine, coarse = (pq.read_table(f"{root}/metrics_{n}min.parquet").to_pylist() for n in (1, 5))
    utc = lambda t: t.replace(tzinfo=dt.timezone.utc)
    for row in fine + coarse:
        row["time"], row["written_at"] = utc(row["time"]), utc(row["written_at"])
    expected = settled_by_hand(fine, coarse, dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc))
    kept = streams.tier_retention(spark, root).collect()
    assert len(kept) == len(expected) < len({(r["key"], r["time"]) for r in fine})
    for r in kept:
        stats, written_at, stored = expected[r.key, utc(r.time)]
        assert (r.agg_values, utc(r.written_at)) == (None if stored is None else stats, written_at)


def test_tiers_stand_in_tables_of_a_connector(spark, run):
    fine, coarse = (ConnectorTable("parquet", {"path": f"{run}/{name}"}) for name in ("fine", "coarse"))
    assert jobs._place(f"format=parquet,path={run}/fine") == fine and jobs._place("s3a://b/x=1") == "s3a://b/x=1"
    stream = in_batches(spark, run, [[record(i, [("a", i)], i * 60_000)] for i in range(3)])
    sj.start_tier_stream(stream, {60000: fine}, f"{run}/checkpoint").awaitTermination()
    assert spark.read.parquet(f"{run}/fine").columns == TIER.fieldNames()
    assert [(r.min_value, r.max_value) for r in jobs.refresh_rollup(spark, fine, coarse).collect()] == [(0, 2)]
    assert jobs.repair_rollup(spark, fine, coarse).count() == 0


@pytest.mark.parametrize("sizes", [(60000,), (1000, 60000)])
def test_a_micro_batch_writes_a_day_to_one_small_file(spark, run, sizes):
    groups = [[record(b, [(f"pool {i}", i + b) for i in range(200)])] for b in range(2)]
    paths = {size: f"{run}/{size}" for size in sizes}
    sj.start_tier_stream(in_batches(spark, run, groups), paths, f"{run}/checkpoint").awaitTermination()
    for path in paths.values():
        assert len(glob.glob(f"{path}/day=*/*.parquet")) == len(groups)
        points = tiers.current_points(read_tier(spark, path))
        assert sorted((r.min_value, r.max_value) for r in points.collect()) == [(i, i + 1) for i in range(200)]
