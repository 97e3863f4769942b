"""Batch query plans over a folder of landed tables.

Every function has the signature ``(spark, root) -> DataFrame``; ``root`` is
the folder holding ``<table>.parquet`` files. Parameters with defaults are
the settings a scheduled job would pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memtier.functions.clocks import clock_as_utc, clock_as_wall_time, offset_minutes
from memtier.operators import analytics, charts, drift, landed, messages, quantiles, rollup, stats, tiers
from memtier.schemas import MINUTE_MS, STREAM_TIER_SIZES_MS, SUMMARY_TIER
from memtier.session import new_run_dir
from memtier.sources.tables import partitions_for, read_tier, read_written, table_path
from memtier.sources.topic import read_topic

UTC = dt.timezone.utc

# Settings used by the example plans below.
RANGE_LO = dt.datetime(2026, 3, 10, 0, 0, tzinfo=UTC)
RANGE_HI = dt.datetime(2026, 3, 10, 6, 0, tzinfo=UTC)
RETENTION_CUTOFF = dt.datetime(2026, 3, 10, tzinfo=UTC)
CATCH_UP_ANCHOR = dt.datetime(2026, 3, 13, 0, 17, tzinfo=UTC)
CATCH_UP_AS_OF = dt.datetime(2026, 3, 31, 0, 0, 0, 1000, tzinfo=UTC)
REBUILD_ANCHOR = dt.datetime(2026, 3, 1, 0, 0, tzinfo=UTC)
DAILY_FIRST_RUN = dt.datetime(2026, 3, 14, tzinfo=UTC)
DAILY_LAST_RUN = dt.datetime(2026, 3, 31, tzinfo=UTC)
QUANTILE_SPANS = (
    (dt.datetime(2026, 3, 1, tzinfo=UTC), dt.datetime(2026, 3, 31, tzinfo=UTC)),
    (dt.datetime(2026, 3, 8, 7, 13, tzinfo=UTC), dt.datetime(2026, 3, 20, 19, 41, tzinfo=UTC)),
)
LATE_DELAY_MS = 600_000
HOUR_MS = 3_600_000


def topic(spark: SparkSession, root: str) -> DataFrame:
    return read_topic(spark, table_path(root, "mem_messages"))


def fine_tier(spark: SparkSession, root: str) -> DataFrame:
    return read_tier(spark, table_path(root, "metrics_1min"))


def coarse_tier(spark: SparkSession, root: str) -> DataFrame:
    return read_tier(spark, table_path(root, "metrics_5min"))


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "heap_snapshots"))


def _readings(spark, root, **kw) -> DataFrame:
    """Readings of the topic; copies of a record may stay where they cannot change the result."""
    return messages.readings(topic(spark, root), **kw)


def _accepted(spark, root, fields) -> DataFrame:
    return messages.accepted(messages.records(topic(spark, root), fields, None))


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate (a bounded collect)."""
    return df.first()[0]


def _written(rows: DataFrame, name: str) -> DataFrame:
    """Writes a job's output table to a new run folder and reads it back."""
    path = f"{new_run_dir(rows.sparkSession, name)}/{name}"
    rows.write.parquet(path)
    return read_written(rows.sparkSession, path, rows.schema)


# --- messages -------------------------------------------------------------


def key_value(spark: SparkSession, root: str) -> DataFrame:
    """One keyed reading per named pool of each accepted record."""
    r = _readings(spark, root)
    return r.select("kafka_partition", "kafka_offset", "pos", "key", "v", "ts")


def message_value(spark: SparkSession, root: str) -> DataFrame:
    """Each record's payload text, once per record id."""
    raw = topic(spark, root).select(*messages.RECORD_ID, "value").dropDuplicates(list(messages.RECORD_ID))
    return raw.select("kafka_partition", "kafka_offset", "value")


def parse_messages(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records as typed messages: sensor, event time, clocks, pools."""
    fields = ("sensor_id", "event_ms", "utctime", "localtime")
    recs = messages.records(topic(spark, root), fields, ("allocated", "utilization", "name", "size"))
    return messages.accepted(recs).select(
        "kafka_partition", "kafka_offset", *fields, F.col("pools").alias("heap_info")
    )


def explode_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per non-null pool element of the typed landing table."""
    return landed.pool_rows(snapshots(spark, root))


def reject_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records and pool elements, written with text and reason to a quarantine table."""
    written = _written(messages.rejects(topic(spark, root), ("value", "broker_ts")), "quarantine")
    return written.select("kafka_partition", "kafka_offset", "pos", "reason")


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed landed messages serialized back to compact JSON."""
    return landed.encode(snapshots(spark, root))


def parse_clock_strings(spark: SparkSession, root: str) -> DataFrame:
    """UTC and local clock strings of accepted records as times, with the UTC offset."""
    recs = _accepted(spark, root, ("event_ms", "utctime", "localtime"))
    return recs.select(
        "kafka_partition",
        "kafka_offset",
        clock_as_utc(F.col("utctime")).alias("utc_time"),
        clock_as_wall_time(F.col("localtime")).alias("local_time"),
        offset_minutes(F.col("utctime"), F.col("localtime")).alias("offset_minutes"),
    )


# --- per-key statistics -----------------------------------------------------


def min_by_key(spark: SparkSession, root: str) -> DataFrame:
    return stats.min_by_key(_readings(spark, root, deduplicate=False))


def max_by_key(spark: SparkSession, root: str) -> DataFrame:
    return stats.max_by_key(_readings(spark, root, deduplicate=False))


def sum_count_by_key(spark: SparkSession, root: str) -> DataFrame:
    return stats.sum_count_by_key(_readings(spark, root))


def avg_by_key(spark: SparkSession, root: str) -> DataFrame:
    return stats.avg_by_key(_readings(spark, root))


def key_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.key_stats(_readings(spark, root))


def join_stats(spark: SparkSession, root: str) -> DataFrame:
    r = _readings(spark, root)
    return stats.join_stats(stats.min_by_key(r), stats.max_by_key(r), stats.avg_by_key(r))


# --- windows ----------------------------------------------------------------


def tumbling_stats(spark: SparkSession, root: str, size_ms: int = HOUR_MS) -> DataFrame:
    """Per-pool statistics over epoch-aligned windows of ``size_ms``."""
    return stats.tumbling_stats(_readings(spark, root), size_ms)


def pool_stats_1min(spark: SparkSession, root: str) -> DataFrame:
    """The 1-minute tier computed as a batch over the whole topic."""
    return stats.tumbling_stats(_readings(spark, root), MINUTE_MS)


def multi_resolution_stats(spark: SparkSession, root: str) -> DataFrame:
    """The three stream tiers (1 s, 30 s, 60 s) in one aggregation."""
    return stats.multi_resolution_stats(_readings(spark, root), STREAM_TIER_SIZES_MS)


def pack_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The 1-minute tier in stored form: key, window end, map of statistics."""
    return tiers.pack(pool_stats_1min(spark, root))


def pool_stats_landed_1min(spark: SparkSession, root: str) -> DataFrame:
    """The 1-minute tier from the typed landing table."""
    return stats.tumbling_stats(landed.landed_readings(snapshots(spark, root)), MINUTE_MS)


def pool_stats_by_sensor_1min(spark: SparkSession, root: str) -> DataFrame:
    """1-minute statistics per device and pool."""
    r = _readings(spark, root, record_fields=("sensor_id",)).where(F.col("sensor_id").isNotNull())
    return stats.tumbling_stats(r, MINUTE_MS, ("sensor_id", "key"), partitions_for(topic(spark, root)))


def allocated_stats_1min(spark: SparkSession, root: str) -> DataFrame:
    """1-minute min, max and integer average of allocated bytes per pool."""
    r = _readings(spark, root, pool_fields=("allocated",))
    windowed = r.withColumn("time", stats.window_end(F.col("ts"), MINUTE_MS))
    names = ("min_allocated", "max_allocated", "avg_allocated")
    return windowed.groupBy("key", "time").agg(*stats.stats_aggs("allocated", names))


def arrival_time_stats_1min(spark: SparkSession, root: str) -> DataFrame:
    """1-minute statistics by broker arrival time, for devices with broken clocks."""
    return stats.tumbling_stats(_readings(spark, root, event_time=False), MINUTE_MS)


# --- stored tiers -----------------------------------------------------------


def scan_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Current version of each 1-minute point, flat."""
    return tiers.current_points(fine_tier(spark, root))


def unpack_metrics(spark: SparkSession, root: str) -> DataFrame:
    return tiers.unpack(tiers.current_points(fine_tier(spark, root)))


def metrics_sql(spark: SparkSession, root: str) -> DataFrame:
    """Registers the current 1-minute points as the SQL view ``metrics``."""
    tiers.unpack(tiers.current_points(fine_tier(spark, root))).createOrReplaceTempView("metrics")
    return spark.sql("SELECT * FROM metrics")


def filter_time_range(spark: SparkSession, root: str, lo=RANGE_LO, hi=RANGE_HI) -> DataFrame:
    ranged = tiers.in_range(fine_tier(spark, root), rollup.ts_literal(lo), rollup.ts_literal(hi))
    return tiers.current_points(ranged).drop("written_at")


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    return tiers.count_points(fine_tier(spark, root))


def count_in_range(spark: SparkSession, root: str, lo=RANGE_LO, hi=RANGE_HI) -> DataFrame:
    ranged = tiers.in_range(fine_tier(spark, root), rollup.ts_literal(lo), rollup.ts_literal(hi))
    return tiers.count_points(ranged)


def latest_time(spark: SparkSession, root: str) -> DataFrame:
    return tiers.latest_time(fine_tier(spark, root))


def resume_point(spark: SparkSession, root: str) -> DataFrame:
    return tiers.latest_time(coarse_tier(spark, root), "resume_time")


def validate_stored_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Stored points that break a rule, reported to a validation table."""
    return _written(tiers.validation_failures(fine_tier(spark, root)), "validation")


def latest_point_per_pool(spark: SparkSession, root: str) -> DataFrame:
    return tiers.latest_point_per_key(tiers.current_points(fine_tier(spark, root), strict=False))


# --- roll-ups -----------------------------------------------------------------


def rollup_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    return rollup.rollup_bootstrap(fine_tier(spark, root))


def rollup_range(spark: SparkSession, root: str, lo=RANGE_LO, hi=RANGE_HI) -> DataFrame:
    return rollup.rollup_range(fine_tier(spark, root), lo, hi)


def rollup_catch_up(spark: SparkSession, root: str, anchor=CATCH_UP_ANCHOR, as_of=CATCH_UP_AS_OF) -> DataFrame:
    return rollup.rollup_catch_up(fine_tier(spark, root), anchor, as_of)


def default_as_of(fine: DataFrame) -> int | None:
    """Greatest 1-minute time plus 1 ms, in epoch microseconds (None when empty)."""
    latest = scalar(fine.agg(F.max(F.unix_micros("time"))))
    return None if latest is None else latest + 1000


def rollup_daily_runs(spark: SparkSession, root: str, first_run=DAILY_FIRST_RUN, last_run=DAILY_LAST_RUN) -> DataFrame:
    """Every 5-minute point added by daily refreshes replayed over the 1-minute log."""
    anchor = scalar(coarse_tier(spark, root).agg(F.max(F.unix_micros("time"))))
    return rollup.rollup_daily_runs(fine_tier(spark, root), anchor, first_run, last_run)


# --- monitoring and fleet analytics ------------------------------------------


def late_records(spark: SparkSession, root: str, delay_ms: int = LATE_DELAY_MS) -> DataFrame:
    return analytics.late_records(_accepted(spark, root, ("event_ms", "broker_ts")), delay_ms)


def rejected_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rejected_summary(messages.rejects(topic(spark, root), ("broker_ts",)))


def event_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.event_lag_quantiles(_accepted(spark, root, ("event_ms", "broker_ts")))


def approx_sensors_per_pool(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sensors_per_pool(_readings(spark, root, record_fields=("sensor_id",), deduplicate=False))


def pool_utilization_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.utilization_quantiles(_readings(spark, root))


def frozen_clock_sensors(spark: SparkSession, root: str) -> DataFrame:
    return analytics.frozen_clock_sensors(_accepted(spark, root, ("event_ms", "sensor_id")))


def sensor_activity(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sensor_activity(_accepted(spark, root, ("event_ms", "sensor_id", "broker_ts")))


def top_pools_daily_peak(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_pools_daily_peak(_readings(spark, root, deduplicate=False))


def duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    return analytics.duplicate_payloads(topic(spark, root))


def fleet_capacity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Memory per pool and day across the fleet, for capacity planning."""
    fields = {"record_fields": ("sensor_id", "broker_ts"), "pool_fields": ("allocated", "size")}
    r = _readings(spark, root, **fields, deduplicate=False)
    return analytics.fleet_capacity_daily(r)


def tier_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Minutes that the live 1-minute tier lacks, lost or silent."""
    tier = read_tier(spark, table_path(root, "metrics_1min_live"))
    return analytics.tier_gaps(tier, _readings(spark, root, deduplicate=False))


def stream_vs_batch_drift(spark: SparkSession, root: str) -> DataFrame:
    """Points of the live 1-minute tier that are not what a batch over the topic gives."""
    stored = tiers.current_points(read_tier(spark, table_path(root, "metrics_1min_live")), strict=False)
    return analytics.tier_drift(stored, pool_stats_1min(spark, root))


def memory_leak_suspects(spark: SparkSession, root: str, min_days: int = 5) -> DataFrame:
    """Pools on single devices whose daily low of allocated memory kept rising."""
    r = _readings(spark, root, record_fields=("sensor_id",), pool_fields=("allocated",), deduplicate=False)
    return analytics.memory_leak_suspects(r, min_days)


def memory_pressure_alerts(spark: SparkSession, root: str, threshold: int = 90, min_readings: int = 3) -> DataFrame:
    """Spells in which a pool on one device stayed nearly full."""
    r = _readings(spark, root, record_fields=("sensor_id",))
    return analytics.memory_pressure_alerts(r, threshold, min_readings)


def clock_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each device's clock error as a line over time; every record is written with its corrected time."""
    path = new_run_dir(spark, "drift")
    recs = _accepted(spark, root, ("event_ms", "broker_ts", "sensor_id")).drop("topic")
    errors = drift.clock_errors(recs)
    errors.write.parquet(f"{path}/errors")
    errors = read_written(spark, f"{path}/errors", errors.schema)
    lines = drift.clock_drift(errors)
    lines.write.parquet(f"{path}/lines")
    lines = read_written(spark, f"{path}/lines", lines.schema)
    drift.corrected_times(errors, lines).write.parquet(f"{path}/corrected")
    return lines


def chart_points(spark: SparkSession, root: str, n_points: int = 200) -> DataFrame:
    """Each pool's stored 1-minute averages, cut to the points that keep their shape."""
    return charts.chart_points(unpack_metrics(spark, root), n_points)
