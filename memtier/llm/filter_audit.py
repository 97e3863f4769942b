"""How quality filters interact: what each one removes, in every order of applying them.

A document is reduced to the set of filters it fails, a mask. Documents of one
part of the corpus with the same mask behave alike in every order, so only
their numbers are needed: at most 32 cells a part for five filters. Each cell
is then folded across the array of all orders: ``aggregate`` walks one order
and notes at which step the cell leaves, ``transform`` does so for every
order, which gives one counter for each step of each order (600 for five
filters). The counters of a part are the elementwise sums over its cells.

The order array is a constant of the plan and goes with it to every task.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memtier.llm.staging import stage

CAPITALS = string.ascii_uppercase.encode()
SYMBOLS = b"#$%&*|"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


MEASURES = "struct<words: long, distinct: long, capitals: long, symbols: long>"


def _measures(texts: pd.Series) -> pd.DataFrame:
    """Words, distinct words, capitals A-Z and odd symbols of UTF-8 texts; bytes are parted at ASCII white space only."""
    rows = []
    for text in texts:
        words = text.split()
        without = (len(text.translate(None, drop)) for drop in (CAPITALS, SYMBOLS))
        rows.append((len(words), len(set(words)), *(len(text) - rest for rest in without)))
    return pd.DataFrame(rows, columns=["words", "distinct", "capitals", "symbols"])


def text_failures(text: Column) -> dict[str, Column]:
    """Which rules a text breaks: too short, repetitive, shouting, or holding odd symbols.

    A: under 50 words. B: under 65 % of the words are distinct. C: over 5 % of
    the characters are capitals A-Z. D: holds one of ``#$%&*|``. Words are
    parted by ASCII white space and compare with case.
    """
    found = F.pandas_udf(_measures, MEASURES)(text.cast("binary"))
    return {
        "A": found["words"] < 50,
        "B": found["distinct"] * 100 < found["words"] * 65,
        "C": found["capitals"] * 100 > F.length(text) * 5,
        "D": found["symbols"] > 0,
    }


def _mask(failures: Sequence[Column]) -> Column:
    """The failed filters as the bits of a number, the first filter the lowest."""
    mask = F.lit(0)
    for place, fails in enumerate(failures):
        mask = mask + F.when(fails, 1 << place).otherwise(0)
    return mask


def failure_cells(docs: DataFrame, labels: DataFrame, failures: Mapping[str, Column], copies: int) -> DataFrame:
    """Numbers of documents, good and toxic ones per part and mask of failed filters.

    Bit ``copies`` of the mask stands for texts that a document with a smaller
    id has too. Only one document of each text lacks it, so the copies of a text
    are counted, never joined: all documents count as copies first, then the
    first holder of each text is moved to the cell without that bit.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumn("text", text).select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        _mask(list(failures.values())).alias("mask"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    judged = rows.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
    judged = stage(judged, "filter-audit")
    cell = ("part", "mask", "good", "toxic")
    holder = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", *cell)
    firsts = judged.groupBy("digest").agg(F.min(holder).alias("first")).select("first.*")
    copy = F.col("mask") + F.lit(1 << copies)
    moved = (
        judged.groupBy(*cell).agg(F.count("*").alias("n")).withColumn("mask", copy)
        .union(firsts.groupBy(*cell).agg((-F.count("*")).alias("n")).withColumn("mask", copy))
        .union(firsts.groupBy(*cell).agg(F.count("*").alias("n")))
    )
    return (
        moved.groupBy("part", "mask")
        .agg(
            F.sum("n").alias("docs"),
            F.sum(F.col("n") * F.col("good")).alias("good"),
            F.sum(F.col("n") * F.col("toxic")).alias("toxic"),
        )
        .where("docs > 0")
    )


def _steps(cell: Column, order: Column) -> Column:
    """The counters of one cell at each step of one order."""
    none = F.lit(0).cast("long")

    def step(state: Column, bit: Column) -> Column:
        fails = cell["mask"].bitwiseAND(bit) != 0
        leaves = state["inside"] & fails
        counted = {
            "kept": F.when(state["inside"] & ~fails, cell["docs"]),
            "removed": F.when(leaves, cell["docs"]),
            "redundant": F.when(fails & ~state["inside"], cell["docs"]),
            "unique_fails": F.when(cell["mask"] == bit, cell["docs"]),
            "good_lost": F.when(leaves, cell["good"]),
            "toxic_lost": F.when(leaves, cell["toxic"]),
        }
        counters = F.struct(*(F.coalesce(counted[c], none).alias(c) for c in COUNTS))
        return F.struct((state["inside"] & ~fails).alias("inside"), F.concat(state["steps"], F.array(counters)).alias("steps"))

    empty = F.array().cast(f"array<struct<{','.join(f'{c}:bigint' for c in COUNTS)}>>")
    start = F.struct(F.lit(True).alias("inside"), empty.alias("steps"))
    return F.aggregate(order, start, step, lambda state: state["steps"])


def audit_orders(cells: DataFrame, filters: str) -> DataFrame:
    """Every step of every order of the filters, for each part of the corpus.

    Takes the cells of ``failure_cells``; bit i of a mask stands for the i-th
    letter of ``filters``. Returns part, filter_order, step (from 1), the
    counters of the step and shapley: what its filter removes, summed over all
    orders. Cells of a part are few however many documents it has.
    """
    orders = ["".join(order) for order in permutations(filters)]
    bits = F.lit([[1 << filters.index(letter) for letter in order] for order in orders])
    add = lambda a, b: F.struct(*((a[c] + b[c]).alias(c) for c in COUNTS))
    folded = F.flatten(F.transform(bits, lambda order: _steps(F.col("cell"), order)))
    counters = cells.select("part", F.struct("mask", "docs", "good", "toxic").alias("cell")).select("part", folded.alias("steps"))
    merged = counters.groupBy("part").agg(F.collect_list("steps").alias("cells")).select(
        "part",
        F.aggregate(F.slice("cells", 2, F.size("cells")), F.col("cells")[0], lambda a, b: F.zip_with(a, b, add)).alias("steps"),
    )
    names = F.lit([order for order in orders for _ in filters])
    each = merged.select("part", F.posexplode("steps").alias("place", "counters")).select(
        "part",
        F.element_at(names, F.col("place") + 1).alias("filter_order"),
        (F.col("place") % len(filters) + 1).alias("step"),
        "counters.*",
    )
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    over_orders = each.groupBy("part", letter.alias("letter")).agg(F.sum("removed").alias("shapley"))
    return (
        each.withColumn("letter", letter)
        .join(over_orders, ["part", "letter"])
        .select("part", "filter_order", "step", *COUNTS, "shapley")
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How the rules of ``text_failures`` and the removal of copies (E) interact.

    Takes doc_id, text and source of documents, doc_id, quality and toxic of
    labels; other columns are ignored. Null texts count as empty, a null source
    as the part with the empty name. A document fails E if one with a smaller id
    has the same text, wherever it is; of rows that share the smallest id of a
    text one counts as the first, and rows without an id come last. A document
    is good or toxic if any of its labels says so. An empty table has no parts
    and gives no rows.
    """
    failures = text_failures(F.col("text"))
    return audit_orders(failure_cells(docs, labels, failures, len(failures)), "".join(failures) + "E")
