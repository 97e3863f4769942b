"""The telemetry topic, as a batch or as a stream.

With ``kafka`` options the records come from a Kafka topic (the Kafka
connector must be on the classpath); otherwise from a folder of landed topic
records with the ``TOPIC_RECORD`` columns, which is how tests and replays run.
A file stream records the files it consumed in its checkpoint, a Kafka
stream the offsets, so a restart resumes after them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memtier.schemas import TOPIC_RECORD

def _kafka_columns():
    return [
        F.col("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("broker_ts"),
    ]


def _split(path: str) -> tuple[str, str | None]:
    """A file path is read through its folder with a name filter."""
    if path.endswith(".parquet"):
        folder, _, name = path.rstrip("/").rpartition("/")
        return folder or ".", name
    return path, None


def read_topic(spark: SparkSession, path: str | None = None, kafka: dict | None = None) -> DataFrame:
    """Topic records as a batch: landed Parquet at ``path``, or a Kafka topic."""
    if kafka:
        return spark.read.format("kafka").options(**kafka).load().select(*_kafka_columns())
    return spark.read.schema(TOPIC_RECORD).parquet(path)


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Topic records as a stream with the declared record schema."""
    if kafka:
        return spark.readStream.format("kafka").options(**kafka).load().select(*_kafka_columns())
    folder, name = _split(path)
    reader = spark.readStream.schema(TOPIC_RECORD).format("parquet")
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)
