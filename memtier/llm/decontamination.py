"""Finding benchmark items inside long documents.

An item counts as contained if a document holds at least a given share of the
item's distinct word shingles, however long the document is. Items are
partitioned by size, and each partition keeps sketches just long enough: a
document that holds the share can miss only so many of an item's shingles, so
it must hold one of any greater number of them. The MinHash sketch of an item
is that many of its shingles with the smallest hashes. A document that meets a
sketch is a candidate and is then verified on all shingles, so the result is
exact. An item of fewer words than a shingle is looked for as a whole: a document
contains it if its words follow each other there.

The benchmark goes to the tasks in blocks of bounded size; each block reads
the documents once.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil

import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memtier.llm.shingles import shingles_of

_PUNCTUATION = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
_FOUND = "array<struct<item_id: long, shared: int, shingles: int>>"


def shingle_set(text: str | None, length: int) -> frozenset[bytes]:
    """The distinct shingles of a text, without case and ASCII punctuation."""
    return frozenset(shingles_of((text or "").lower().encode().translate(_PUNCTUATION).split(), length))


def sketch_size(shingles: int, containment: float) -> int:
    """Shingles to keep for items whose size is in the same partition (the powers of two)."""
    largest = (1 << shingles.bit_length()) - 1
    return min(shingles, largest - ceil(containment * largest - 1e-9) + 1)


class ItemIndex:
    """Benchmark items by the shingles of their sketches."""

    def __init__(self, items: list[tuple[int, str | None]], length: int, containment: float, least_words: int):
        self._length, self._containment = length, containment
        self._items = [(item_id, shingle_set(text, length)) for item_id, text in items]
        self._sketches: dict[bytes, list[int]] = {}
        self._short: dict[int, dict[bytes, list[int]]] = {}  # by number of words
        for place, (_, shingles) in enumerate(self._items):
            if len(shingles) == 1 and (words := next(iter(shingles)).count(b" ") + 1) in range(least_words, length):
                self._short.setdefault(words, {}).setdefault(*shingles, []).append(place)
                continue
            smallest = sorted(shingles, key=xxhash.xxh64_intdigest)[: sketch_size(len(shingles), containment)]
            for shingle in smallest if shingles else ():
                self._sketches.setdefault(shingle, []).append(place)

    def contained_in(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item, shared shingles, shingles of the item) for every item that the text contains."""
        document = shingle_set(text, self._length)
        candidates = {place for shingle in self._sketches.keys() & document for place in self._sketches[shingle]}
        found = []
        for item_id, shingles in (self._items[place] for place in sorted(candidates)):
            shared = len(shingles & document)
            if shared >= self._containment * len(shingles) - 1e-9:
                found.append((item_id, shared, len(shingles)))
        for words, items in self._short.items():
            for run in items.keys() & shingle_set(text, words):
                found += [(self._items[place][0], 1, 1) for place in items[run]]
        return found


def _search(items: Broadcast, shingle: int, containment: float, least_words: int) -> Callable:
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemIndex(items.value, shingle, containment, least_words)
        for batch in texts:
            yield pd.Series([index.contained_in(text) for text in batch], dtype=object)

    return F.pandas_udf(search, _FOUND)


def _searches(
    benchmark: DataFrame, shingle: int, containment: float, block_bytes: int, least_words: int
) -> Iterator[Callable]:
    """A column function from text to contained items for each block of the benchmark."""
    items = benchmark.select("item_id", "text").distinct()
    total = items.agg(F.sum(F.octet_length("text") + F.lit(64))).first()[0] or 0
    blocks = ceil(total / block_bytes)
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = benchmark.sparkSession.sparkContext.broadcast([tuple(row) for row in chosen])

        yield _search(shared, shingle, containment, least_words)


def contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle: int = 5,
    containment: float = 0.8,
    block_bytes: int = 32 << 20,
    least_words: int = 1,
) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    Takes ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of
    the benchmark; other columns are ignored. Returns doc_id, item_id, shared
    and shingles (shared and all distinct shingles of the item) and
    containment. An item of fewer words than a shingle counts as one shingle,
    found wherever its words follow each other; very short items are thus found
    in many texts that have nothing to do with them, unless ``least_words``
    leaves them to texts that consist of nothing else. Null and wordless texts
    contain nothing and are contained nowhere. Repeated documents are reported each; repeated
    items count once, and items without an id are found like others. An empty table on either side gives no rows.
    """
    found = [
        docs.select("doc_id", F.explode(search("text")).alias("item"))
        for search in _searches(benchmark, shingle, containment, block_bytes, least_words)
    ]
    if not found:
        found = [docs.where("false").select("doc_id", F.explode(F.lit(None).cast(_FOUND)).alias("item"))]
    return reduce(DataFrame.union, found).select(
        "doc_id", "item.*", (F.col("item.shared") / F.col("item.shingles")).alias("containment")
    )


def without_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle: int = 5,
    containment: float = 0.8,
    block_bytes: int = 32 << 20,
    least_words: int = 3,
) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns.

    Items of fewer than ``least_words`` words count only where they are the
    whole text: a name or a number within a longer one is no sign that it holds
    the benchmark.
    """
    for search in _searches(benchmark, shingle, containment, block_bytes, least_words):
        docs = docs.where(F.size(search("text")) == 0)
    return docs
