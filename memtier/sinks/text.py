"""Plain-text exports: one line per reading, one folder per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memtier.sources.tables import read_written

_NOTE = T.StructType([T.StructField("value", T.StringType())])


def reading_lines(readings: DataFrame) -> DataFrame:
    """'(' + key + ',' + v + ')' per reading, the key written as it is."""
    line = F.concat(F.lit("("), F.col("key"), F.lit(","), F.col("v").cast("string"), F.lit(")"))
    return readings.select(line.alias("line"))


def noted_time(spark: SparkSession, path: str) -> int | None:
    """The time noted at ``path``, by this run or an earlier one."""
    noted = read_written(spark, path, _NOTE, "text").first()
    return int(noted["value"]) if noted else None


def note_time(spark: SparkSession, path: str, time_ms: int) -> None:
    spark.range(1).select(F.lit(str(time_ms)).alias("value")).write.mode("append").text(path)


def write_lines(lines: DataFrame, prefix: str, batch_time_ms: int) -> str | None:
    """Writes lines to ``<prefix>_<batch time ms>``; no folder when there are none.

    Nothing that stands there is removed. The lines are read whole in either
    case, as a streaming batch must be.
    """
    lines.persist()
    try:
        if not lines.count():
            return None
        path = f"{prefix}_{batch_time_ms}"
        lines.write.mode("append").text(path)
        return path
    finally:
        lines.unpersist()
