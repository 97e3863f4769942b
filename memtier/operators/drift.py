"""Clock errors of devices as lines over time, fitted so that late arrivals do not move them.

The drift of a clock is the median slope over pairs of its records. Records are
dealt by hash into equal samples and all pairs within each sample are taken, so
every record counts alike and the work grows with the records, not with their
square. What a record adds to the share of slopes below any value is the same in
samples as over all pairs; only terms of one over the sample's size are left,
about a thousandth. Each sample passes on quantiles of its slopes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memtier.functions.timecols import MICROS_PER_DAY, millis_to_ts
from memtier.operators.analytics import QUANTILE_ACCURACY

SAMPLE = 1000
QUANTILES = 500


def _slopes(days: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Slopes over all pairs of different times, or ``QUANTILES`` of them at equal distances."""
    a, b = np.triu_indices(len(days), 1)
    apart = days[b] != days[a]
    slopes = np.sort((errors[b] - errors[a])[apart] / (days[b] - days[a])[apart])
    if len(slopes) <= QUANTILES:
        return slopes
    return slopes[((np.arange(QUANTILES) + 0.5) * len(slopes) / QUANTILES).astype(int)]


def clock_errors(recs: DataFrame) -> DataFrame:
    """Each record's arrival in days since the device's first one, and how far its clock was off.

    Takes accepted records with event_ms, broker_ts and sensor_id; those without
    a sensor_id are left out.
    """
    known = recs.where(F.col("sensor_id").isNotNull())
    firsts = known.groupBy("sensor_id").agg(F.min("broker_ts").alias("first_arrival"), F.count("*").alias("n"))
    us = F.unix_micros("broker_ts")
    return known.join(firsts, "sensor_id").select(
        *recs.columns,
        "first_arrival",
        "n",
        ((us - F.unix_micros("first_arrival")) / F.lit(float(MICROS_PER_DAY))).alias("day"),
        ((F.col("event_ms") * 1000 - us) / F.lit(1000.0)).alias("off_ms"),
    )


def clock_drift(errors: DataFrame) -> DataFrame:
    """A line through the clock errors of each device that was heard at two times or more.

    Takes ``clock_errors`` of records with their ids; returns sensor_id,
    first_arrival, drift_ms_per_day and error_ms, the error at the first arrival.
    """
    sample = F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.ceil(F.col("n") / SAMPLE)).alias("sample")

    def slopes(rows: pd.DataFrame) -> pd.DataFrame:
        found = _slopes(rows["day"].to_numpy(), rows["off_ms"].to_numpy())
        return pd.DataFrame({"sensor_id": rows["sensor_id"].iloc[0], "slope": found})

    middle = lambda value: F.percentile_approx(value, 0.5, QUANTILE_ACCURACY)
    drifts = (
        errors.select("sensor_id", "day", "off_ms", sample)
        .groupBy("sensor_id", "sample")
        .applyInPandas(slopes, "sensor_id long, slope double")
        .groupBy("sensor_id")
        .agg(middle("slope").alias("drift_ms_per_day"))
    )
    left = F.col("off_ms") - F.col("drift_ms_per_day") * F.col("day")
    return errors.join(drifts, "sensor_id").groupBy("sensor_id", "first_arrival", "drift_ms_per_day").agg(middle(left).alias("error_ms"))


def corrected_times(errors: DataFrame, drifts: DataFrame) -> DataFrame:
    """Every record of the devices with a fitted clock, with the event time as a right clock would give it."""
    lines = drifts.select("sensor_id", "drift_ms_per_day", "error_ms")
    off = F.col("error_ms") + F.col("drift_ms_per_day") * F.col("day")
    return errors.join(lines, "sensor_id").select(
        "kafka_partition",
        "kafka_offset",
        "sensor_id",
        millis_to_ts(F.col("event_ms")).alias("event_time"),
        F.timestamp_micros(F.round((F.col("event_ms") - off) * 1000).cast("long")).alias("corrected_time"),
    )
