"""Documents joined by the Jaccard similarity of their word shingles, with parity sketches.

Each distinct shingle is hashed and XORed into one of the cells of a sketch, so
two sketches differ in at most as many cells as their sets have shingles that
only one of them holds. Sets that are similar enough have few of these, and a
document needs to show only one cell more than that to share one with each of
its partners. It shows the fullest ones, which say most about the set; as the
order of cells depends on nothing but their content, both partners show the one
they share. Cells are numbered per size band (powers of two), and a document is
entered in every band that a larger partner may be in.

Documents that share a cell form a bucket. First every document of a bucket is
held against one leader, which joins large groups of near copies at once. In the
buckets that still hold several groups, documents of different groups are
compared by bit sketches, whose Hamming distance is never above the number of
shingles that only one set holds: first for as few pairs as would join all that
are near, then, with the groups that these have left, for all pairs. What passes
is verified on the whole sets. Buckets of many documents are compared in blocks,
so no link is lost and no bucket has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memtier.llm.components import connected_components
from memtier.llm.shingles import shingles_of, words_of
from memtier.llm.staging import stage

SKETCH = "struct<size: long, digest: binary, cells: array<long>>"
SET = "struct<size: long, hashes: binary, bits: binary>"
PAIR = ["a", "b", "group_a", "group_b"]
BLOCK = 4096


def shingle_hashes(text: bytes | None, length: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    return np.unique(np.fromiter((xxhash.xxh64_intdigest(s) for s in shingles_of(words_of(text), length)), np.uint64))


def most_apart(total: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Shingles that two linked sets of ``total`` shingles together can have for themselves."""
    return total * (100 - percent) // (100 + percent)


def largest_partner(size: int, percent: int) -> int:
    return size * 100 // percent


def _mixed(values: np.ndarray) -> np.ndarray:
    """Numbers spread over all 64 bits, so that sums of them name cells."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shown_cells(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the cells that a set shows, for each size band it is entered in."""
    size = len(hashes)
    reach = most_apart(size + largest_partner(size, percent), percent)
    if not reach:
        return np.zeros(0, np.uint64)  # only equal sets are similar enough
    keys = []
    for band in range(size.bit_length(), largest_partner(size, percent).bit_length() + 1):
        widest = (1 << band) - 1
        cells = (most_apart(widest + largest_partner(widest, percent), percent) + 1) * 23 // 20
        # the hashes are sorted, so those of a cell stand together
        place = ((hashes >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(place, prepend=np.uint64(cells)))
        counts, words = np.zeros(cells, np.int64), np.zeros(cells, np.uint64)
        filled = place[starts].astype(np.int64)
        counts[filled] = np.diff(starts, append=size)
        words[filled] = np.bitwise_xor.reduceat(hashes, starts)
        fullest = np.lexsort((np.arange(cells), words, -counts))[: reach + 1]
        keys.append(_mixed(words[fullest] + _mixed(fullest.astype(np.uint64) + np.uint64(band << 40))))
    return np.concatenate(keys)


def parity_bits(hashes: np.ndarray) -> bytes:
    """A bit for each value of the low hash bits, set if an odd number of shingles has it.

    The number of bits is a power of two, at least eight times the size of the set.
    """
    width = max(64, 1 << (8 * len(hashes) - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _folded(bits: bytes, width: int) -> np.ndarray:
    """A sketch of fewer bits: those that the smaller width no longer tells apart are XORed."""
    return np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, width), axis=0)


def _sketches(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            hashes = shingle_hashes(text, shingle)
            cells = shown_cells(hashes, percent).view(np.int64) if len(hashes) else ()
            rows.append((len(hashes), xxhash.xxh128_digest(hashes.tobytes()), cells))
        return pd.DataFrame(rows, columns=["size", "digest", "cells"])

    return docs.select("doc_id", F.pandas_udf(sketch, SKETCH)(F.col("text").cast("binary")).alias("s")).select("doc_id", "s.*")


def _whole_sets(docs: DataFrame, ids: DataFrame, shingle: int) -> DataFrame:
    """All hashes and the bit sketch of the sets that are to be compared."""

    def whole(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_hashes(text, shingle) for text in texts]
        return pd.DataFrame({"size": map(len, sets), "hashes": [s.tobytes() for s in sets], "bits": map(parity_bits, sets)})

    texts = docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return texts.select(F.col("doc_id").alias("id"), F.pandas_udf(whole, SET)(F.col("text").cast("binary")).alias("s")).select("id", "s.*")


def _near_pairs(percent: int, spanning: bool):
    """Pairs of a bucket's documents from different groups whose bit sketches are near enough, with their groups.

    With ``spanning`` the groups of a pair count as one from then on, so there
    are fewer pairs than documents.
    """

    def pairs(ids: np.ndarray, groups: np.ndarray, sizes: np.ndarray, bits: list[bytes]) -> Iterator[tuple[int, ...]]:
        width = min(map(len, bits)) // 8
        sketches = np.stack([_folded(b, width) for b in bits])
        names, counts = np.unique(groups, return_counts=True)
        order = np.argsort(groups == names[counts.argmax()], kind="stable")
        ids, groups, sizes, sketches = ids[order], groups[order], sizes[order], sketches[order]
        given = groups.copy()
        for i in range(len(ids) - counts.max()):  # the largest group comes last and is not held against itself
            others = np.flatnonzero(groups[i + 1 :] != groups[i]) + i + 1
            apart = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
            near = apart <= most_apart(sizes[others] + sizes[i], percent)
            for j in others[near][np.argsort(apart[near], kind="stable")].tolist():
                if groups[j] != groups[i]:
                    yield int(ids[i]), int(ids[j]), int(given[i]), int(given[j])
                    if spanning:
                        groups[groups == groups[j]] = groups[i]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, bucket in groupby(rows, key=lambda row: row[:3]):
            ids, groups, sizes, bits = list(zip(*bucket, strict=True))[3:]
            found = list(pairs(np.array(ids), np.array(groups), np.array(sizes), bits))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], PAIR)

    return search


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the groups of the pairs whose whole shingle sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def judge(a: bytes, b: bytes) -> bool:
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * shared >= percent * (len(a) + len(b) - shared)

        return pd.Series([judge(a, b) for a, b in zip(left, right, strict=True)], dtype=bool)

    side = lambda name: sets.select(F.col("id").alias(name), F.col("hashes").alias(f"set_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(similar("set_a", "set_b")).select(
        F.col("group_a").alias("a"), F.col("group_b").alias("b")
    )


def _leader_pairs(members: DataFrame) -> DataFrame:
    """One pair for each document: with the leader it shares most buckets with.

    A bucket is led by its least id, so what is found already links to the least node.
    """
    held = members.join(members.groupBy("key").agg(F.min("id").alias("b")), "key").where("id <> b")
    shared = held.groupBy(F.col("id").alias("a"), "b").agg(F.count("*").alias("n"))
    pairs = shared.groupBy("a").agg(F.max_by("b", F.struct("n", -F.col("b"))).alias("b"))
    return pairs.select("a", "b", F.col("a").alias("group_a"), F.col("b").alias("group_b"))


def _remaining_pairs(members: DataFrame, sets: DataFrame, percent: int, spanning: bool) -> DataFrame:
    """Pairs of different groups in a bucket that their bit sketches do not rule out."""
    open_buckets = (
        members.groupBy("key")
        .agg(F.count("*").alias("n"), F.min("group").alias("least"), F.max("group").alias("most"))
        .where("least < most")
        .select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        members.join(open_buckets, "key")
        .select("key", "id", "group", block.alias("own"), others.alias("other"))
        .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "group")
        .join(sets.select("id", "size", "bits"), "id")
        .select("key", "i", "j", "id", "group", "size", "bits")
        .repartition("key", "i", "j")
        .sortWithinPartitions("key", "i", "j")
        .mapInArrow(_near_pairs(percent, spanning), ", ".join(f"{c} long" for c in PAIR))
        .distinct()
    )


def similar_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The group of similar documents that each document belongs to.

    Documents are linked if the shingles that both have are at least ``percent``
    (75 or more) of those that either has; groups are the connected components.
    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns
    doc_id, n_shingles and component_id, the smallest doc_id of the group. A
    text of fewer words than a shingle is one shingle. Null and wordless texts
    have none and are alone. Repeated rows are kept. A row without an id gets
    the group of an equal set that has one, else null, and links no others. An
    empty table gives no rows.
    """
    rows = stage(_sketches(docs, shingle, percent), "shingle-sketches")
    sets = (
        rows.where("size > 0 and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), *(F.first(c).alias(c) for c in ("size", "cells")))
    )
    distinct = stage(sets, "shingle-sets")
    cells = distinct.select(F.explode("cells").alias("key"), "id")
    shared = cells.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    members = stage(cells.join(shared.select("key"), "key", "left_semi").distinct(), "shingle-buckets")
    whole = stage(_whole_sets(docs, members.select(F.col("id").alias("doc_id")).distinct(), shingle), "shingle-hashes")

    groups = connected_components(_verified(_leader_pairs(members), whole, percent))
    for spanning in (True, False):
        known = members.join(groups.withColumnRenamed("node", "id"), "id", "left")
        grouped = stage(known.select("key", "id", F.coalesce("component", "id").alias("group")), "shingle-grouped")
        links = _verified(_remaining_pairs(grouped, whole, percent, spanning), whole, percent)
        groups = connected_components(links.union(groups))
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "digest", F.coalesce("component", "id").alias("component_id")
    )
    return rows.join(named, "digest", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
