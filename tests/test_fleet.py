"""Fleet queries against plain Python over the same readings."""

import datetime as dt
from collections import defaultdict
from itertools import groupby

import pytest

from memtier.operators import analytics, messages
from memtier.plans import queries

MINUTE = dt.timedelta(minutes=1)


def readings(spark, root):
    fields = ("sensor_id", "broker_ts")
    return messages.readings(queries.topic(spark, root), record_fields=fields, pool_fields=("allocated", "size")).collect()


def test_fleet_capacity_counts_last_reports(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    last = {}
    for r in readings(spark, root):
        if r.sensor_id is not None:
            order = (r.ts, r.broker_ts, r.kafka_partition, r.kafka_offset, r.pos)
            place = (r.sensor_id, r.key, r.ts.date())
            if place not in last or order > last[place][0]:
                last[place] = (order, r.size, r.allocated)
    expected = defaultdict(lambda: [0, 0, 0])
    for (_, key, day), (_, size, allocated) in last.items():
        total = expected[day, key]
        total[:] = total[0] + 1, total[1] + size, total[2] + allocated
    found = queries.fleet_capacity_daily(spark, root).collect()
    assert {(r.day, r.key): [r.devices, r.total_size, r.total_allocated] for r in found} == expected


def test_gaps_and_stored_minutes_make_up_the_span(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    stored, reported = defaultdict(set), defaultdict(set)
    for r in spark.read.parquet(f"{root}/metrics_1min_live.parquet").select("key", "time").collect():
        if r.time.second == r.time.microsecond == 0:
            stored[r.key].add(r.time)
    for r in readings(spark, root):
        reported[r.key].add(r.ts.replace(second=0, microsecond=0) + MINUTE)
    expected = {}
    for key in stored.keys() | reported.keys():
        at, end, before = min(stored[key] | reported[key]), max(stored[key] | reported[key]), None
        while at <= end:
            cause = None if at in stored[key] else "lost" if at in reported[key] else "silent"
            if cause and cause == before:
                expected[key, first][1:] = at, expected[key, first][2] + 1
            elif cause:
                first = at
                expected[key, first] = [cause, at, 1]
            at, before = at + MINUTE, cause
    found = queries.tier_gaps(spark, root).collect()
    assert {(r.key, r.first_minute): [r.cause, r.last_minute, r.minutes] for r in found} == expected
    assert len(found) == len(expected)


def test_rising_lows_are_found_with_their_ends(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    lows, day = defaultdict(dict), dt.timedelta(days=1)
    for r in readings(spark, root):
        if r.sensor_id is not None:
            of_pool = lows[r.sensor_id, r.key]
            of_pool[r.ts.date()] = min(r.allocated, of_pool.get(r.ts.date(), r.allocated))
    expected = set()
    for pool, low in lows.items():
        for first in low:
            last = first
            while last + day in low and low[last + day] > low[last]:
                last += day
            goes_on = first - day in low and low[first - day] < low[first]
            if not goes_on and (last - first).days >= 4:
                expected.add((*pool, first, last, low[first], low[last]))
    found = queries.memory_leak_suspects(spark, root).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 0


def test_pressure_spells_cross_hours_and_end_at_lower_readings(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    seen = defaultdict(dict)
    for r in readings(spark, root):
        if r.sensor_id is not None:
            seen[r.sensor_id, r.key][r.ts] = max(r.v, seen[r.sensor_id, r.key].get(r.ts, r.v))
    expected = set()
    for pool, values in seen.items():
        for high, spell in groupby(sorted(values.items()), key=lambda x: x[1] >= 70):
            spell = list(spell)
            if high and len(spell) >= 3:
                expected.add((*pool, spell[0][0], spell[-1][0], len(spell), max(v for _, v in spell)))
    found = queries.memory_pressure_alerts(spark, root, threshold=70).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 0


def test_drift_names_missing_extra_and_differing_points(spark):
    at = dt.datetime(2026, 3, 1)
    schema = "key string, time timestamp, min_value long, max_value long, avg_value long"
    stored = [("same", at, 1, 3, 2), ("a", at, 1, 3, None), ("a ", at, 1, 1, 1)]
    expected = [("same", at, 1, 3, 2), ("a", at, 1, 3, 2), ("A", at, 5, 5, 5)]
    found = analytics.tier_drift(spark.createDataFrame(stored, schema), spark.createDataFrame(expected, schema)).collect()
    assert {(r.key, r.status, r.stored_avg, r.expected_avg) for r in found} == {
        ("a", "differs", None, 2), ("a ", "extra", 1, None), ("A", "missing", None, 5)
    }


@pytest.mark.parametrize(
    "name", ["min_by_key", "max_by_key", "top_pools_daily_peak", "approx_sensors_per_pool", "fleet_capacity_daily", "memory_leak_suspects"]
)
def test_copies_that_change_nothing_are_not_removed(spark, data_dir, name):
    execution = getattr(queries, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution()
    assert "hashpartitioning(topic" not in execution.executedPlan().toString()
    assert execution.optimizedPlan().toString().count("from_json") == 1
