"""Mixing sources to target weights by capped water-filling.

A mix draws a given number of words from its sources in proportion to their
weights, but no source more often than ``max_epochs`` times; what a capped
source leaves over goes to the others, by weight, until none is above its
cap. The fixed point has a closed form: source i gets min(cap_i, level *
weight_i), and the level is the largest of the levels found when the sources
with the smallest cap per weight are taken as capped one after the other.

Within a source every document is taken the same whole number of times. The
remaining words are one seeded draw: documents in order of a hash of their
id, up to a cut. Only the document at the cut is taken in part. The cut is
found from sums over hash ranges, so no task sees a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memtier.llm.staging import stage

WORD = r"[^\x20\x09-\x0D]+"
CYCLE = (5, 2, 1)


def _source_key(source: Column) -> Column:
    """A join key that is never null: '-' for no source, else '+' and the name."""
    return F.coalesce(F.concat(F.lit("+"), source.cast("string")), F.lit("-"))


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to one row per source with ``size`` and ``weight``."""
    order = Window.orderBy(F.col("size") / F.col("weight"), "source_key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cap = F.col("size") * F.lit(float(max_epochs))
    goal = F.sum("size").over(everything) * F.lit(float(min(share, max_epochs)))
    level = (goal - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        sources.withColumn("level", level)
        .withColumn("target", F.least(cap, F.max("level").over(everything) * F.col("weight")))
        .drop("level")
    )


def _measured(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("draw"),
    )


def plan_mix(rows: DataFrame, share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """How each source is taken: one row per source of measured documents.

    Columns: source_key, source_size, target, whole (times each document is
    taken), cut (last hash of the partial draw, null for none) and part (the
    share of the documents at the cut that is taken). Sources are weighted
    5, 2, 1, repeating, in code point order, a missing source last.
    """
    keyed = rows.withColumn("source_key", _source_key(F.col("source"))).withColumn("range", F.shiftright("draw", 52))
    ranges = keyed.groupBy("source_key", "source", "range").agg(F.sum("size").alias("size"))
    ranked = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, CYCLE)), (F.pmod(ranked - 1, F.lit(len(CYCLE))) + 1).cast("int"))
    sources = ranges.groupBy("source_key", "source").agg(F.sum("size").alias("size")).withColumn("weight", weight)
    whole = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0)
    filled = (
        water_fill(sources, share, max_epochs)
        .withColumn("whole", whole)
        .withColumn("extra", F.round(F.col("target") - F.col("whole") * F.col("size")).cast("long"))
        .select("source_key", F.col("size").alias("source_size"), "target", "whole", "extra")
    )
    running = lambda by, over: F.sum("size").over(
        Window.partitionBy(by).orderBy(over).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    at_cut = (F.col("upto") - F.col("size") < F.col("extra")) & (F.col("extra") <= F.col("upto"))
    cut_range = (
        ranges.withColumn("upto", running("source_key", "range"))
        .join(filled.select("source_key", "extra"), "source_key")
        .where(at_cut)
        .select("source_key", "range", (F.col("extra") - F.col("upto") + F.col("size")).alias("extra"))
    )
    cuts = (
        keyed.join(cut_range, ["source_key", "range"])
        .groupBy("source_key", "draw", "extra")
        .agg(F.sum("size").alias("size"))
        .withColumn("upto", running("source_key", "draw"))
        .where(at_cut)
        .select(
            "source_key",
            F.col("draw").alias("cut"),
            ((F.col("extra") - F.col("upto") + F.col("size")) / F.col("size")).alias("part"),
        )
    )
    return filled.drop("extra").join(cuts, "source_key", "left")


def _times(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds the plan's columns and ``times``, how often a document is taken."""
    partial = F.when(F.col("draw") < F.col("cut"), 1.0).when(F.col("draw") == F.col("cut"), F.col("part"))
    return (
        rows.withColumn("source_key", _source_key(F.col("source")))
        .join(plan, "source_key")
        .withColumn("times", F.col("whole") + F.coalesce(partial, F.lit(0.0)))
    )


def mix_sources(docs: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 42) -> DataFrame:
    """The words that the mix takes from each document.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns doc_id, size (words), source_size, target (of its source) and
    taken. Null and empty texts have no words and give none; a null source is
    a source of its own; repeated rows are documents of their own, and those
    with one id share the draw. An empty table gives no rows.
    """
    rows = stage(_measured(docs, seed), "mixing")
    plan = stage(plan_mix(rows, share, max_epochs), "mixing-plan")  # few rows, which Spark then can see
    return _times(rows, plan).select(
        "doc_id", "size", "source_size", "target", F.round(F.col("size") * F.col("times")).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 42) -> DataFrame:
    """The mix itself: whole documents, repeated as often as they are taken.

    Keeps all columns. The document at a source's cut is taken if half of it
    or more would be.
    """
    plan = stage(plan_mix(_measured(docs, seed), share, max_epochs), "mixing")
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))
    row = row.select("document", "document.source", F.xxhash64("document.doc_id", F.lit(seed)).alias("draw"))
    copies = F.array_repeat(F.lit(0), F.round("times").cast("int"))
    return _times(row, plan).select("document", F.explode(copies)).select("document.*")
