"""Batch readers for landed Parquet tables and stored tiers."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from memtier.schemas import TIER


@dataclass(frozen=True)
class ConnectorTable:
    """A table behind a Spark connector, named by the connector's own options."""

    format: str
    options: dict[str, str]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def partitions_for(rows: DataFrame, most: int = 50_000) -> int:
    """A number of partitions that gives each at most about ``most`` of ``rows``, and every core one."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // most))


def read_written(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet", **options) -> DataFrame:
    """A table that a job writes, by its declared schema; empty if nothing was written yet."""
    try:
        return spark.read.format(fmt).schema(schema).options(**options).load(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _read_connector(spark: SparkSession, table: ConnectorTable) -> DataFrame:
    try:
        return spark.read.format(table.format).options(**table.options).load()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], TIER)


def read_tier(spark: SparkSession, path: str | ConnectorTable, fmt: str = "parquet", **options) -> DataFrame:
    """A stored tier in its declared form: key, time, agg_values, written_at.

    A tier partitioned by ``day`` keeps that column, so that range reads skip
    the other days. A Parquet tier that does not exist yet is empty. Any
    format with a Spark connector works (a Cassandra table, for example).
    """
    if isinstance(path, ConnectorTable):
        df = _read_connector(spark, path)
    elif fmt == "parquet":
        df = read_written(spark, path, TIER, **options)
    else:
        df = spark.read.format(fmt).options(**options).load(path)
    return df.select(*TIER.fieldNames(), *(c for c in df.columns if c == "day"))


def newest_day(tier: DataFrame) -> DataFrame:
    """The rows of the last day of a tier stored by day, found by the names of its folders.

    A tier stored in another way is returned whole.
    """
    if "day" not in tier.columns:
        return tier
    days = {found[1] for file in tier.inputFiles() if (found := re.search(r"/day=(\d{4}-\d{2}-\d{2})/", file))}
    return tier.where(F.col("day") == dt.date.fromisoformat(max(days))) if days else tier
