"""The operators of this package applied to the tables of a folder.

Each function takes (spark, folder of ``<table>.parquet``) and returns a
DataFrame over the whole table. Models learn from one part of the documents,
told by a checksum of the id, so that the rest can show how well they do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memtier.llm import (
    decontamination,
    filter_audit,
    language,
    mixing,
    nearest,
    packing,
    ppm,
    secret_scan,
    shingle_join,
    simhash,
    surrogates,
    toxicity,
)
from memtier.sources.tables import read_table


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _with_fold(found: DataFrame, held_out: Column) -> DataFrame:
    """Puts ``held_out`` after the id."""
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *found.columns[1:])


def documents_in_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document in one of 40 shards of nearly equal bytes."""
    placed = packing.shard_by_bytes(read_table(spark, root, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, with a digest of the spans."""
    found = secret_scan.scan_secrets(read_table(spark, root, "documents"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.col("base_spans"), 256).alias("base_sha256"), "spans"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = read_table(spark, root, "documents")
    return _with_fold(language.identify_languages(docs, _fold(4) != 2), _fold(4) == 2)


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with personal data replaced by surrogates."""
    return surrogates.pseudonymize(read_table(spark, root, "documents"), key="corpus")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learnt from four fifths of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    scored = _with_fold(toxicity.score_toxicity(docs, labels, _fold(5) != 0), _fold(5) == 0)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of one and a half times the corpus takes from each document."""
    return mixing.mix_sources(read_table(spark, root, "documents"), share=1.5, max_epochs=2.0)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontamination.contained_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of every document under models of six sevenths of them."""
    scored = ppm.score_texts(read_table(spark, root, "documents"), _fold(7) != 2)
    return _with_fold(scored, ~F.col("learns")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle=3, radius=2)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    return nearest.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each quality filter removes at every step of every order of the five filters."""
    return filter_audit.audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of every document by shared runs of four words."""
    return shingle_join.similar_groups(read_table(spark, root, "documents"), shingle=4, percent=85)
