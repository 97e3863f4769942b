"""Near-duplicate documents by SimHash fingerprints and Burkhard-Keller trees.

A fingerprint has 64 bits, each set if it is set in over half the hashes of
the document's word shingles. Documents are linked if their fingerprints
differ in at most ``radius`` bits, and groups are the connected components.

The search tree over all fingerprints is kept as many small ones. The 64 bits
are cut into ``radius + 2`` pieces; fingerprints within the radius agree in at
least two pieces, so they meet in the shard named by these pieces and their
values. Each shard has its own tree, whose children are keyed by Hamming
distance to the parent: a search follows only edges within the radius of the
distance at hand. Shards are dealt by shuffle, as their total grows with the
corpus. Equal fingerprints are one entry, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memtier.llm.components import connected_components
from memtier.llm.shingles import shingles_of, words_of
from memtier.llm.staging import stage

SEED = 42
BITS = 64


def fingerprint(text: bytes | None, length: int) -> int:
    """The SimHash of a text over shingles of ``length`` words; 0 without words."""
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles_of(words_of(text), length)), np.uint64)
    if not len(hashes):
        return 0
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


class DistanceTree:
    """A Burkhard-Keller tree of distinct integers under the Hamming distance."""

    def __init__(self):
        self._root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self._root is None:
            self._root = (value, {})
            return
        node = self._root
        while (distance := (value ^ node[0]).bit_count()) in node[1]:
            node = node[1][distance]
        node[1][distance] = (value, {})

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Every stored integer at most ``radius`` bits from ``value``."""
        open_nodes = [self._root] if self._root else []
        while open_nodes:
            stored, children = open_nodes.pop()
            distance = (value ^ stored).bit_count()
            if distance <= radius:
                yield stored
            for edge in range(max(1, distance - radius), distance + radius + 1):
                if edge in children:
                    open_nodes.append(children[edge])


def _shard_links(members: Iterable[tuple[int, int]], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the members (fingerprint, id) of a shard just as all pairs within the radius do."""
    tree, ids, parent = DistanceTree(), {}, {}

    def root(value: int) -> int:
        while parent[value] != value:
            parent[value] = value = parent[parent[value]]
        return value

    for value, doc_id in members:
        ids[value], parent[value] = doc_id, value
        for near in tree.within(value, radius):
            a, b = root(value), root(near)
            if a != b:
                parent[a] = b
                yield ids[value], ids[near]
        tree.add(value)


def shard_keys(fingerprints: np.ndarray, radius: int) -> list[np.ndarray]:
    """For each pair of pieces, the fingerprints with all other bits cleared."""
    cuts = [BITS * i // (radius + 2) for i in range(radius + 3)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(cuts, cuts[1:])]
    return [fingerprints & np.uint64(a | b) for a, b in combinations(masks, 2)]


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints within ``radius`` bits.

    Takes columns bits (long) and id (long). Pairs joined through others of
    their shard may be left out; connected components are those of all links.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["bits"].to_numpy().view(np.uint64)
            for pieces, keys in enumerate(shard_keys(bits, radius)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(bits), pieces, np.int32)), pa.array(keys.view(np.int64)), batch["bits"], batch["id"]],
                    ["pieces", "shard", "bits", "id"],
                )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(batch[c].to_pylist() for c in ("pieces", "shard", "bits", "id")), strict=True)
        )
        mask = (1 << BITS) - 1
        for _, shard in groupby(rows, key=lambda row: row[:2]):
            members = [(row[2] & mask, row[3]) for row in shard]
            if len(members) > 1 and (links := list(_shard_links(members, radius))):
                yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links], pa.schema({"a": pa.int64(), "b": pa.int64()}))

    dealt = prints.select("bits", "id").mapInArrow(deal, "pieces int, shard long, bits long, id long")
    return (
        dealt.repartition("pieces", "shard")
        .sortWithinPartitions("pieces", "shard")
        .mapInArrow(search, "a long, b long")
    )


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and bits, the fingerprint as a signed long, of every document."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return docs.select("doc_id", simhash(F.col("text").cast("binary")).alias("bits"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns
    doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    doc_id of the group. Null, empty and blank texts have fingerprint zero and
    are linked like any other. Repeated rows are kept. A row without an id
    gets the group of its fingerprint, if a row with an id has that too, and
    else null. An empty table gives no rows.
    """
    rows = stage(fingerprints(docs, shingle), "simhash")
    prints = stage(
        rows.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("id")), "simhash-distinct"
    )
    # one id can stand for several fingerprints where ids repeat; the links then go through it
    groups = connected_components(link_fingerprints(prints, radius))
    named = stage(
        prints.join(groups, prints["id"] == groups["node"], "left").select(
            "bits", F.coalesce("component", "id").alias("component_id")
        ),
        "simhash-groups",
    )
    return rows.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The documents without near-duplicates: one row of each group.

    Keeps all columns. Rows are told apart by a key of their own, so different
    texts that share an id and texts without an id are judged like any other.
    The row with the smallest id stays, one without an id only among such rows.
    """
    # written, as the keys depend on how the rows are laid out
    keyed = stage(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "simhash-rows")
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")), shingle, radius)
    named = groups.select(F.col("doc_id").alias("key"), "component_id").join(keyed.select("key", "row.doc_id"), "key")
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "key")
    kept = named.groupBy("component_id").agg(F.min(order).alias("first")).select("first.key")
    return keyed.join(kept, "key", "left_semi").select("row.*")
