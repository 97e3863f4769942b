"""Feed monitoring and fleet analytics over records and readings.

Every function here is a grouped aggregate with map-side combine (or a
window over already aggregated rows), so a hot device or a hot pool name is
reduced before any exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memtier.functions.timecols import millis_to_ts, utc_day, utc_hour, window_end
from memtier.functions.numbers import exact_sum
from memtier.operators.messages import RECORD_ID

# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def lag_ms() -> F.Column:
    """Arrival lag: broker time minus event time, in milliseconds (may be negative)."""
    return F.unix_millis(F.col("broker_ts")) - F.col("event_ms")


def late_records(recs: DataFrame, delay_ms: int) -> DataFrame:
    """Accepted records that reached the broker more than ``delay_ms`` after their event time."""
    return recs.select(
        "kafka_partition",
        "kafka_offset",
        millis_to_ts(F.col("event_ms")).alias("event_time"),
        "broker_ts",
        lag_ms().alias("lateness_ms"),
    ).where(F.col("lateness_ms") > F.lit(delay_ms))


def rejected_summary(rejects: DataFrame) -> DataFrame:
    """Reject rows per UTC hour of arrival and reason."""
    return (
        rejects.groupBy(utc_hour(F.col("broker_ts")).alias("hour"), "reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("hour", "reason", "n")
    )


def event_lag_quantiles(recs: DataFrame) -> DataFrame:
    """Approximate median, p95 and p99 arrival lag per UTC hour of arrival."""
    q = F.percentile_approx(lag_ms(), [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    agg = recs.groupBy(utc_hour(F.col("broker_ts")).alias("hour")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("hour", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50_ms", "p95_ms", "p99_ms"))])


def sensors_per_pool(readings: DataFrame) -> DataFrame:
    """Distinct devices reporting each pool per UTC day.

    Counted exactly in two aggregation levels, (key, day, sensor) then
    (key, day), both with map-side combine. The distinct tuples are few
    (devices x pools x days), so the exact count costs about what a sketch
    would and is exact for small groups as well.
    """
    tuples = (
        readings.where(F.col("sensor_id").isNotNull())
        .select("key", utc_day(F.col("ts")).alias("day"), "sensor_id")
        .distinct()
    )
    return tuples.groupBy("key", "day").agg(F.count(F.lit(1)).alias("sensors"))


def utilization_quantiles(readings: DataFrame) -> DataFrame:
    """Reading count and approximate p50 and p95 utilization per pool and UTC day."""
    q = F.percentile_approx(F.col("v"), [0.5, 0.95], QUANTILE_ACCURACY)
    agg = readings.groupBy("key", utc_day(F.col("ts")).alias("day")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("key", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def frozen_clock_sensors(recs: DataFrame, min_records: int = 3) -> DataFrame:
    """Devices with at least ``min_records`` accepted records, all with one event time."""
    per = recs.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_ms").alias("lo"), F.max("event_ms").alias("hi")
    )
    return per.where((F.col("n") >= min_records) & (F.col("lo") == F.col("hi"))).select(
        "sensor_id", "n", millis_to_ts(F.col("lo")).alias("event_time")
    )


def sensor_activity(recs: DataFrame) -> DataFrame:
    """Per device: record count, first and last event time, last arrival."""
    return recs.where(F.col("sensor_id").isNotNull()).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        millis_to_ts(F.min("event_ms")).alias("first_event"),
        millis_to_ts(F.max("event_ms")).alias("last_event"),
        F.max("broker_ts").alias("last_arrival"),
    )


def top_pools_daily_peak(readings: DataFrame, k: int = 5) -> DataFrame:
    """Per UTC day, the k pools with the highest peak utilization.

    Readings are first reduced to one row per (day, key); the ranking window
    then sorts only those rows. Ties go to the key smaller in UTF-8 byte
    order, which is Spark's default string ordering.
    """
    peaks = readings.groupBy(utc_day(F.col("ts")).alias("day"), "key").agg(F.max("v").alias("max_value"))
    order = Window.partitionBy("day").orderBy(F.col("max_value").desc(), F.col("key").asc())
    ranked = peaks.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("day", F.col("rank").cast("int").alias("rank"), "key", "max_value")


def duplicate_payloads(raw: DataFrame) -> DataFrame:
    """Payload texts delivered under more than one offset (producer retries).

    Repeated 128-bit fingerprints are found first, on rows without text. They
    then select the records whose texts are compared exactly, so a fingerprint
    collision cannot merge two different texts.
    """
    texts = raw.where(F.col("value").isNotNull() & (F.length("value") > 0)).select(
        *RECORD_ID,
        "broker_ts",
        "value",
        F.xxhash64("value").alias("h1"),
        F.xxhash64(F.lit("payload"), "value").alias("h2"),
    )
    ids = texts.select(*RECORD_ID, "h1", "h2").dropDuplicates(list(RECORD_ID))
    repeated = ids.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1).select("h1", "h2")
    with_text = texts.join(repeated, ["h1", "h2"], "left_semi").dropDuplicates(list(RECORD_ID))
    first = F.min(F.struct("broker_ts", "kafka_partition", "kafka_offset"))
    groups = with_text.groupBy("h1", "h2", "value").agg(F.count(F.lit(1)).alias("copies"), first.alias("f"))
    return groups.where(F.col("copies") > 1).select(
        F.col("f.kafka_partition").alias("first_partition"),
        F.col("f.kafka_offset").alias("first_offset"),
        "copies",
        "value",
    )


def fleet_capacity_daily(readings: DataFrame) -> DataFrame:
    """Memory that each pool has and uses per day, from every device's last report.

    Takes readings with sensor_id, broker_ts, allocated and size. Those
    without a sensor_id are left out. Per device, pool and day one fixed-size
    row is kept by the aggregate, so no device's readings meet in one place.
    """
    order = F.struct("ts", "broker_ts", "kafka_partition", "kafka_offset", "pos")
    last = (
        readings.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id", "key", utc_day(F.col("ts")).alias("day"))
        .agg(F.max_by(F.struct("size", "allocated"), order).alias("last"))
    )
    return last.groupBy("day", "key").agg(
        F.count("*").alias("devices"),
        exact_sum(F.col("last.size")).alias("total_size"),
        exact_sum(F.col("last.allocated")).alias("total_allocated"),
    )


def tier_gaps(tier: DataFrame, readings: DataFrame) -> DataFrame:
    """Runs of minutes that a stored 1-minute tier lacks, per pool.

    A run is ``lost`` if the topic has readings for its minutes and ``silent``
    if it has none. Only distinct minutes per pool are compared, a number
    bounded by the time covered.
    """
    minute = lambda t: F.call_function("div", F.unix_micros(t), F.lit(60_000_000))
    aligned = F.pmod(F.unix_micros("time"), F.lit(60_000_000)) == 0
    stored = tier.where(aligned).select("key", minute(F.col("time")).alias("m"), F.lit(True).alias("stored"))
    reported = readings.select("key", minute(window_end(F.col("ts"), 60_000)).alias("m"), F.lit(False).alias("stored"))
    seen = stored.union(reported).groupBy("key", "m").agg(F.max("stored").alias("stored"))

    by_minute = Window.partitionBy("key").orderBy("m")
    silent = (
        seen.withColumn("first", F.lag("m").over(by_minute) + 1)
        .where("first < m")
        .select("key", "first", (F.col("m") - 1).alias("last"), F.lit("silent").alias("cause"))
    )
    lost = (
        seen.where(~F.col("stored"))
        .withColumn("run", F.col("m") - F.row_number().over(by_minute))
        .groupBy("key", "run")
        .agg(F.min("m").alias("first"), F.max("m").alias("last"))
        .select("key", "first", "last", F.lit("lost").alias("cause"))
    )
    return silent.union(lost).select(
        "key",
        F.timestamp_seconds(F.col("first") * 60).alias("first_minute"),
        F.timestamp_seconds(F.col("last") * 60).alias("last_minute"),
        "cause",
        (F.col("last") - F.col("first") + 1).alias("minutes"),
    )


def memory_leak_suspects(readings: DataFrame, min_days: int = 5) -> DataFrame:
    """Runs of at least ``min_days`` days on which a pool's daily low kept rising.

    Takes readings with sensor_id and allocated. The low of a day is the least
    memory that a pool of one device had allocated; what a leak holds is never
    given back, so it lifts every low. An equal or smaller low starts a new
    run, and a day without readings ends one.
    """
    lows = (
        readings.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id", "key", utc_day(F.col("ts")).alias("day"))
        .agg(F.min("allocated").alias("low"))
    )
    by_day = Window.partitionBy("sensor_id", "key").orderBy("day")
    rises = (F.lag("day").over(by_day) == F.date_sub("day", 1)) & (F.lag("low").over(by_day) < F.col("low"))
    runs = lows.withColumn("starts", F.when(rises, 0).otherwise(1)).withColumn("run", F.sum("starts").over(by_day))
    return (
        runs.groupBy("sensor_id", "key", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.min("low").alias("first_low"),
            F.max("low").alias("last_low"),
            F.count("*").alias("days"),
        )
        .where(F.col("days") >= min_days)
        .select("sensor_id", "key", "first_day", "last_day", "first_low", "last_low")
    )


def memory_pressure_alerts(readings: DataFrame, threshold: int = 90, min_readings: int = 3) -> DataFrame:
    """Spells of at least ``min_readings`` successive readings of ``threshold`` or more.

    Takes readings with sensor_id; those of one pool, device and time count as
    one, the greatest. Readings between the same two lower ones have seen the
    same number of lower ones, which names their spell. Spells are first found
    within each day, where the lower readings shrink to their number, and then
    joined over the days, so the readings of a busy device are never sorted in
    one task and all are shuffled once.
    """
    pool = ("sensor_id", "key")
    high = F.col("v") >= threshold
    within = Window.partitionBy(*pool, "day").orderBy("ts", F.desc("v"))
    seen = (
        readings.where(F.col("sensor_id").isNotNull())
        .select(*pool, F.unix_date(utc_day(F.col("ts"))).alias("day"), "ts", "v")
        .withColumn("again", F.lag("ts").over(within) == F.col("ts"))
        .where(~F.coalesce("again", F.lit(False)))
    )
    earlier = Window.partitionBy(*pool).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    return (
        seen.withColumn("before", F.count_if(~high).over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*pool, "day", F.when(high, F.col("before")).alias("before"))
        .agg(
            F.min("ts").alias("started"),
            F.max("ts").alias("ended"),
            F.count_if(high).alias("n_readings"),
            F.max("v").alias("peak"),
            F.count_if(~high).alias("lower"),
        )
        .withColumn("spell", F.col("before") + F.coalesce(F.sum("lower").over(earlier), F.lit(0)))
        .where(F.col("n_readings") > 0)
        .groupBy(*pool, "spell")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("n_readings").alias("n_readings"),
            F.max("peak").alias("peak"),
        )
        .where(F.col("n_readings") >= min_readings)
        .drop("spell")
    )


def tier_drift(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Points in which a stored tier and the result expected of it are not the same.

    Both sides are flat points (key, time, min_value, max_value, avg_value).
    ``status`` is missing (not stored), extra (not expected) or differs. A
    statistic that a stored point lacks is null and differs from every number.
    """
    names = ("min", "max", "avg")
    side = lambda points, name: points.select(
        "key", "time", *(F.col(f"{s}_value").alias(f"{name}_{s}") for s in names), F.lit(True).alias(name)
    )
    same = F.lit(True)
    for s in names:
        same = same & F.col(f"stored_{s}").eqNullSafe(F.col(f"expected_{s}"))
    status = (
        F.when(F.col("stored").isNull(), "missing").when(F.col("expected").isNull(), "extra").when(~same, "differs")
    )
    return (
        side(stored, "stored")
        .join(side(expected, "expected"), ["key", "time"], "full")
        .withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select("key", "time", "status", *(f"{side}_{s}" for side in ("stored", "expected") for s in names))
    )
