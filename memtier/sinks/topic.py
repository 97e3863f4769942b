"""Publishing messages to a topic, or to a folder of text files offline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish(encoded: DataFrame, topic: str | None = None, kafka: dict | None = None, folder: str | None = None) -> None:
    """One record per row of ``encoded`` (column ``json``), with no record key.

    With ``kafka`` options the rows go to ``topic`` through the Kafka
    connector; otherwise each becomes one line of a text file under ``folder``.
    """
    values = encoded.select(F.col("json").alias("value"))
    if kafka:
        values.write.format("kafka").options(**kafka).option("topic", topic).save()
    else:
        values.write.mode("append").text(folder)


def read_published(spark, folder: str) -> DataFrame:
    """What a reader of the offline destination finds: value text, no key."""
    return spark.read.text(folder).select(F.lit(None).cast("string").alias("msg_key"), F.col("value"))
