"""Streaming jobs: tier statistics, landing, quarantine and exports.

Each job reads the topic as a stream (Kafka, or landed files replayed in
order), de-duplicates records by id in state, and writes through a sink
that makes a replayed micro-batch harmless, with a checkpoint so that a
restart resumes after the last committed batch.

Tier statistics keep every accepted reading however late it arrives: with no
watermark the aggregation state keeps one partial aggregate (min, max, exact
sum, count) per (resolution, key, window) and the update-mode output
rewrites a window whenever a late reading changes it. Passing
``watermark_delay`` bounds that state at the cost of dropping readings later
than the delay. The RocksDB state store keeps large state on local disk.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from memtier.functions.numbers import decimal_average
from memtier.functions.timecols import utc_day, window_end
from memtier.operators import devices, messages, stats
from memtier.sinks import text as text_sink
from memtier.sinks.tier_table import CLOCK, append_points, newest_stamp
from memtier.sources.tables import ConnectorTable, read_tier, read_written

_STATE_STORE = "spark.sql.streaming.stateStore"
ROCKSDB = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # a micro-batch saves what it changed, not the files of the whole store
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # counting the rows would look up each key once more for every change
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    # changes stay in memory up to this size in every store
    f"{_STATE_STORE}.rocksdb.writeBufferSizeMB": "16",
}


def use_rocksdb(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB (disk-backed), with each setting that is not already chosen."""
    chosen = spark.sparkContext.getConf()
    for key, value in ROCKSDB.items():
        if not chosen.contains(key):
            spark.conf.set(key, value)


@contextmanager
def _adaptive(spark: SparkSession) -> Iterator[None]:
    """Plans the writes within adaptively, so that they are laid out by day.

    Spark turns this off for a stream with state, whose own plan is fixed before.
    """
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _trigger(writer, trigger: Mapping | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def tier_stats(
    source: DataFrame, sizes_ms: Sequence[int], watermark_delay: str | None = None, deduplicate: bool = True
) -> DataFrame:
    """Streaming statistics for every tier size from one parse and one aggregation.

    With ``watermark_delay`` a window is dropped from state once no reading of
    at most that delay can fall into it: windows are stamped with their end,
    which may lie the largest size ahead of the newest reading, so that size
    is added to the delay.
    """
    r = messages.readings(source, deduplicate=deduplicate)
    sizes = F.array(*[F.lit(int(s)).cast("bigint") for s in sizes_ms])
    tiered = r.select("key", "ts", "v", F.explode(sizes).alias("resolution_ms"))
    tiered = tiered.withColumn("time", window_end(F.col("ts"), F.col("resolution_ms")))
    if watermark_delay:
        tiered = tiered.withWatermark("time", f"{watermark_delay} {max(sizes_ms)} milliseconds")
    # added as decimals, which is how checkpoints of running streams hold their sums
    return tiered.groupBy("resolution_ms", "key", "time").agg(*stats.stats_aggs("v", average=decimal_average))


def start_tier_stream(
    source: DataFrame,
    tier_paths: Mapping[int, str | ConnectorTable],
    checkpoint: str,
    trigger: Mapping | None = None,
    watermark_delay: str | None = None,
    query_name: str | None = None,
    deduplicate: bool = True,
) -> StreamingQuery:
    """Upserts per-pool statistics into one tier table per window size.

    ``tier_paths`` maps a window size in ms to its tier table. Each
    micro-batch's updated windows are appended with one write stamp; the
    latest write of a point wins when the tier is read. Turn ``deduplicate``
    off for a Kafka source, whose checkpointed stream gives each record once.
    """
    use_rocksdb(source.sparkSession)
    updates = tier_stats(source, list(tier_paths), watermark_delay, deduplicate)
    for path in tier_paths.values():
        CLOCK.pass_over(newest_stamp(read_tier(source.sparkSession, path)))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if len(tier_paths) > 1:  # one tier reads the batch once
            batch.persist()
        try:
            stamp = CLOCK.next()
            with _adaptive(batch.sparkSession):
                for size, path in tier_paths.items():
                    rows = batch.where(F.col("resolution_ms") == F.lit(size)).drop("resolution_ms")
                    append_points(rows, path, stamp)
        finally:
            batch.unpersist()

    writer = updates.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start()


def start_quarantine(
    source: DataFrame, path: str, checkpoint: str, trigger: Mapping | None = None, deduplicate: bool = True
) -> StreamingQuery:
    """Rejected records (with their text) and nameless readings, with reasons.

    Written by Spark's file sink, whose commit log makes each batch land
    exactly once.
    """
    use_rocksdb(source.sparkSession)
    rej = messages.rejects(source, ("value", "broker_ts"), deduplicate)
    writer = (
        rej.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, trigger).start()


def start_source_landing(source: DataFrame, path: str, checkpoint: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Each record once, unchanged, into a landing table (exactly-once file sink)."""
    use_rocksdb(source.sparkSession)
    recs = source.select(*messages.RECORD_ID, "msg_key", "value", "broker_ts").dropDuplicates(
        list(messages.RECORD_ID)
    )
    writer = recs.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


TYPED_FIELDS = ("sensor_id", "event_ms", "utctime", "localtime")


def typed_messages(source: DataFrame) -> DataFrame:
    """Accepted records as typed messages, with the UTC day of the event time."""
    recs = messages.records(source, TYPED_FIELDS, ("allocated", "utilization", "name", "size"))
    return messages.accepted(recs).select(
        "kafka_partition",
        "kafka_offset",
        *TYPED_FIELDS,
        F.col("pools").alias("heap_info"),
        utc_day(F.timestamp_millis(F.col("event_ms"))).alias("day"),
    )


def start_landing(source: DataFrame, path: str, checkpoint: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Lands accepted records as a typed table partitioned by UTC event day."""
    use_rocksdb(source.sparkSession)
    writer = (
        typed_messages(source)
        .writeStream.format("parquet")
        .partitionBy("day")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def _batch_time_ms() -> int:
    return int(dt.datetime.now(dt.timezone.utc).timestamp() * 1000)


def start_microbatch_stats(source: DataFrame, path: str, checkpoint: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Per micro-batch statistics per pool, stamped with the batch's processing time.

    No state crosses batches: copies of a record count once within a batch;
    each batch's rows go to their own ``batch_id`` partition, overwritten on
    replay so a replay does not add rows.
    """
    use_rocksdb(source.sparkSession)
    recs = messages.records(source, ("event_ms",), ("name", "utilization"), deduplicate=False)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        elems = messages.pool_elements(batch.dropDuplicates(list(messages.RECORD_ID))).where(F.col("name").isNotNull())
        r = elems.select(F.col("name").alias("key"), F.col("utilization").alias("v"))
        out = stats.key_stats(r).withColumn("time", F.timestamp_millis(F.lit(_batch_time_ms())))
        out.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(path)

    writer = recs.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_console_preview(
    source: DataFrame, checkpoint: str, record_path: str | None = None, trigger: Mapping | None = None, rows: int = 10
) -> StreamingQuery:
    """Prints the first ``rows`` updated 1-minute windows of each micro-batch.

    With ``record_path`` the printed rows are also kept, tagged with the
    batch id, so a run can be inspected afterwards.
    """
    use_rocksdb(source.sparkSession)
    updates = tier_stats(source, [60000]).drop("resolution_ms")

    def show(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.count()  # a batch must be read whole for its state to be committed
            head = batch.limit(rows)
            head.show(rows, truncate=False)
            if record_path:
                head.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
                    "partitionOverwriteMode", "dynamic"
                ).partitionBy("batch_id").parquet(record_path)
        finally:
            batch.unpersist()

    writer = updates.writeStream.outputMode("update").foreachBatch(show).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_text_export(source: DataFrame, prefix: str, checkpoint: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Every reading of each micro-batch as '(name,utilization)' into ``<prefix>_<batch ms>``."""
    use_rocksdb(source.sparkSession)
    recs = messages.records(source, ("event_ms",), ("name", "utilization"))

    def export(batch: DataFrame, batch_id: int) -> None:
        elems = messages.pool_elements(batch).where(F.col("name").isNotNull())
        lines = text_sink.reading_lines(elems.select(F.col("name").alias("key"), F.col("utilization").alias("v")))
        spark, note = source.sparkSession, f"{checkpoint}/exported/{batch_id}"
        if text_sink.noted_time(spark, note) is not None:
            lines.count()  # a replay is read whole, so that its state is committed, but not written again
            return
        time_ms = _batch_time_ms()
        text_sink.write_lines(lines, prefix, time_ms)
        text_sink.note_time(spark, note, time_ms)

    writer = recs.writeStream.foreachBatch(export).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


HEARD = "sensor_id long, slot long, first long, last long, batch_id int"
SILENCES = "sensor_id long, last_heard timestamp, missed_at timestamp, batch_id int"


def _write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Writes what a micro-batch adds to a table; a replay of the batch puts it in the same place."""
    rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(path)


def start_silence_alerts(
    source: DataFrame, heard_path: str, alerts_path: str, checkpoint: str, max_silence_us: int, trigger: Mapping | None = None
) -> StreamingQuery:
    """Reports each device once it has sent nothing for longer than ``max_silence_us``.

    Time moves on with every record of any device, so an alert is raised while
    the silence lasts. What was heard is kept per device and slot of that
    length; a micro-batch looks only at the slots since the present of the one
    before, or since its own oldest record if that came late.
    """
    spark = source.sparkSession
    recs = messages.records(source, ("broker_ts", "sensor_id"), None, event_time=False, deduplicate=False)

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        _write_batch(devices.heard_slots(batch, max_silence_us), heard_path, batch_id)
        heard = read_written(spark, heard_path, HEARD)
        now = F.col("batch_id") == batch_id
        oldest, before = heard.agg(F.min(F.when(now, F.col("slot"))), F.max(F.when(~now, F.col("slot")))).first()
        if oldest is None:
            return
        since = min(oldest, oldest if before is None else before) - 1
        silent = devices.silences(heard.where(F.col("slot") >= since), max_silence_us)
        known = read_written(spark, alerts_path, SILENCES).where(F.col("batch_id") != batch_id)
        _write_batch(silent.join(known, ["sensor_id", "last_heard"], "left_anti"), alerts_path, batch_id)

    writer = recs.writeStream.foreachBatch(raise_alerts).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def standing_alerts(spark: SparkSession, heard_path: str, alerts_path: str, max_silence_us: int) -> DataFrame:
    """The alerts raised so far, without those that a record arriving late has proved wrong."""
    silent = devices.silences(read_written(spark, heard_path, HEARD), max_silence_us)
    alerts = read_written(spark, alerts_path, SILENCES).drop("batch_id")
    return alerts.join(silent, ["sensor_id", "last_heard"], "left_semi")


OUTCOMES = "kafka_partition int, kafka_offset long, msg_key string, broker_ts timestamp, reason string"


def start_outcomes(source: DataFrame, path: str, checkpoint: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Lands who sent each record and whether it was good, without its text, each once per delivery."""
    recs = messages.records(source, ("msg_key", "broker_ts"), None, deduplicate=False)
    outcomes = recs.select("kafka_partition", "kafka_offset", "msg_key", "broker_ts", "reason")
    writer = outcomes.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()
