"""Preparing a corpus for training: five stages from raw documents to shards.

Each stage takes (spark, documents, folder of tables) and returns what it
keeps; ``run`` applies them one after the other and writes each result as
Parquet to the shared checkpoint folder, from which the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memtier.llm.decontamination import without_benchmark
from memtier.llm.language import with_language
from memtier.llm.mixing import mixed_documents
from memtier.llm.packing import sharded_documents
from memtier.llm.simhash import keep_one_per_group
from memtier.llm.staging import stage
from memtier.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a language: null texts, texts without letters and unclear ones."""
    return with_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one_per_group(docs, shingle=3, radius=2)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and samples documents until the sources have their target weights."""
    return mixed_documents(docs, share=1.5, max_epochs=2.0)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives every document of the mix a shard and a place in it, copies scattered."""
    return sharded_documents(docs, shards=40)


STAGES = [
    ("language", keep_identified),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark),
    ("mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of the prepared corpus, with the shard and slot of each."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), f"corpus-{name}")
    return docs
