"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from memtier.session import new_run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet to a new folder of shared storage and reads it back.

    Later steps start from the written rows: they survive lost executors,
    and values that depend on how tasks were laid out stay as they are.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
