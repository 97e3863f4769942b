"""Query plans that run a streaming job or a sink and return what it wrote.

Each function takes (spark, root), runs the job to completion over the
topic landed in ``root`` (``availableNow``: every record available now, in
micro-batches, then stop), writing its tables and checkpoints to a fresh
folder under the shared checkpoint root, and returns the written table read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memtier.functions.timecols import MICROS_PER_HOUR
from memtier.operators import devices, landed, messages, tiers
from memtier.plans import jobs
from memtier.plans.queries import REBUILD_ANCHOR, RETENTION_CUTOFF, pool_stats_1min, snapshots, topic
from memtier.schemas import READING, STREAM_TIER_SIZES_MS, TIER, TOPIC_RECORD
from memtier.session import new_run_dir
from memtier.sinks import jdbc, topic as topic_sink
from memtier.sources.tables import read_tier, read_written, table_path
from memtier.sources.topic import read_topic_stream
from memtier.streaming import jobs as sj

TIER_NAMES = {1000: "tier_1s", 30000: "tier_30s", 60000: "tier_1min"}


def topic_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_topic_stream(spark, table_path(root, "mem_messages"))


def read_tier_flat(spark: SparkSession, path: str) -> DataFrame:
    """A tier table's current points, flat (key, time, min/max/avg_value)."""
    return tiers.current_points(read_tier(spark, path)).drop("written_at")


def run_tier_streams(spark: SparkSession, root: str, sizes=STREAM_TIER_SIZES_MS) -> dict[int, str]:
    """Runs the tier job (and its quarantine) over the topic; returns the tier paths."""
    run = new_run_dir(spark, "tiers")
    paths = {size: f"{run}/{TIER_NAMES.get(size, f'tier_{size}ms')}" for size in sizes}
    stream = topic_stream(spark, root)
    q1 = sj.start_tier_stream(stream, paths, f"{run}/_checkpoints/tiers")
    q2 = sj.start_quarantine(topic_stream(spark, root), f"{run}/quarantine", f"{run}/_checkpoints/quarantine")
    q1.awaitTermination()
    q2.awaitTermination()
    return paths


def pool_stats_stream_1s(spark: SparkSession, root: str) -> DataFrame:
    return read_tier_flat(spark, run_tier_streams(spark, root, (1000,))[1000])


def pool_stats_stream_30s(spark: SparkSession, root: str) -> DataFrame:
    return read_tier_flat(spark, run_tier_streams(spark, root, (30000,))[30000])


def pool_stats_stream_1min(spark: SparkSession, root: str) -> DataFrame:
    return read_tier_flat(spark, run_tier_streams(spark, root, (60000,))[60000])


def multi_tier_stream(spark: SparkSession, root: str) -> DataFrame:
    paths = run_tier_streams(spark, root)
    parts = [read_tier_flat(spark, p).withColumn("resolution_ms", F.lit(size).cast("bigint")) for size, p in paths.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("resolution_ms", "key", "time", "min_value", "max_value", "avg_value")


def sink_metrics_stream(spark: SparkSession, root: str) -> DataFrame:
    path = run_tier_streams(spark, root, (60000,))[60000]
    return tiers.current_versions(read_tier(spark, path)).select("key", "time", "agg_values")


def source_stream(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "landing")
    sj.start_source_landing(topic_stream(spark, root), f"{run}/records", f"{run}/_checkpoint").awaitTermination()
    return read_written(spark, f"{run}/records", TOPIC_RECORD).select("kafka_partition", "kafka_offset", "msg_key", "value", "broker_ts")


def land_messages(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "typed")
    stream = topic_stream(spark, root)
    q1 = sj.start_landing(stream, f"{run}/messages", f"{run}/_checkpoints/messages")
    q2 = sj.start_quarantine(topic_stream(spark, root), f"{run}/quarantine", f"{run}/_checkpoints/quarantine")
    q1.awaitTermination()
    q2.awaitTermination()
    return read_written(spark, f"{run}/messages", sj.typed_messages(stream).schema).select(
        "kafka_partition", "kafka_offset", *sj.TYPED_FIELDS, "heap_info"
    )


def microbatch_stats(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "microbatch")
    sj.start_microbatch_stats(topic_stream(spark, root), f"{run}/stats", f"{run}/_checkpoint").awaitTermination()
    schema = "key string, min_value long, max_value long, avg_value long, time timestamp, batch_id int"
    return read_written(spark, f"{run}/stats", schema).select(
        "batch_id", "key", "time", "min_value", "max_value", "avg_value"
    )


def console_preview(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "console")
    sj.start_console_preview(topic_stream(spark, root), f"{run}/_checkpoint", f"{run}/preview").awaitTermination()
    schema = "key string, time timestamp, min_value long, max_value long, avg_value long, batch_id int"
    return read_written(spark, f"{run}/preview", schema)


def text_export(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "text")
    sj.start_text_export(topic_stream(spark, root), f"{run}/out/readings", f"{run}/_checkpoint").awaitTermination()
    return read_written(spark, f"{run}/out/readings_*", "value string", "text").select(F.col("value").alias("line"))


def quarantine_replay(spark: SparkSession, root: str) -> DataFrame:
    """Readings won back from the topic's rejected records by parsing them again."""
    run = new_run_dir(spark, "replay")
    messages.rejects(topic(spark, root), ("value", "broker_ts")).write.parquet(f"{run}/quarantine")
    jobs.replay_quarantine(spark, f"{run}/quarantine", f"{run}/readings", f"{run}/remaining")
    return read_written(spark, f"{run}/readings", READING).drop("topic")


def publish_messages(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "publish")
    topic_sink.publish(landed.encode(snapshots(spark, root)), folder=f"{run}/topic")
    return topic_sink.read_published(spark, f"{run}/topic")


def keystats_export(spark: SparkSession, root: str) -> DataFrame:
    """Exports the 1-minute windows to an embedded Derby database, twice, and reads it back."""
    run = new_run_dir(spark, "keystats")
    url = f"jdbc:derby:{run}/db;create=true"
    jdbc.create_table(spark, url)
    windows = pool_stats_1min(spark, root)
    for _ in range(2):
        jdbc.export(spark, windows, url, rejects_path=f"{run}/rejects")
    return jdbc.read_table(spark, url)


def rollup_rebuild(spark: SparkSession, root: str, anchor=REBUILD_ANCHOR, as_of=None) -> DataFrame:
    run = new_run_dir(spark, "rebuild")
    return jobs.rebuild_rollup(spark, table_path(root, "metrics_1min"), f"{run}/tier_5min", anchor, as_of)


def tier_retention(spark: SparkSession, root: str, cutoff=RETENTION_CUTOFF) -> DataFrame:
    """The 1-minute tier without old points that the 5-minute tier safely holds."""
    run = new_run_dir(spark, "retention")
    fine, coarse = table_path(root, "metrics_1min"), table_path(root, "metrics_5min")
    return jobs.retain_tier(spark, fine, coarse, f"{run}/tier_1min", cutoff).select(*TIER.fieldNames())


def silent_device_alerts(spark: SparkSession, root: str, max_silence_hours: int = 24) -> DataFrame:
    """Devices that sent nothing for longer than allowed, one alert for each silence."""
    run = new_run_dir(spark, "silences")
    heard, alerts, longest = f"{run}/heard", f"{run}/alerts", max_silence_hours * MICROS_PER_HOUR
    sj.start_silence_alerts(topic_stream(spark, root), heard, alerts, f"{run}/_checkpoint", longest).awaitTermination()
    return sj.standing_alerts(spark, heard, alerts, longest)


def healed_rejects(spark: SparkSession, root: str, max_wait_hours: int = 6) -> DataFrame:
    """Each rejected record with the first good one that its device sent soon after, if any."""
    run = new_run_dir(spark, "healed")
    sj.start_outcomes(topic_stream(spark, root), f"{run}/outcomes", f"{run}/_checkpoint").awaitTermination()
    return devices.healed_rejects(read_written(spark, f"{run}/outcomes", sj.OUTCOMES), max_wait_hours * MICROS_PER_HOUR)
