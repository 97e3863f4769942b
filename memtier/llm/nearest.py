"""Approximate nearest neighbours by query-aware collision counting.

Each vector is projected on a number of random lines, and each line keeps its
projections sorted. A query opens a window around its own projection on every
line. A vector whose projections fall into the windows of enough lines is
likely near and is verified by its true distance. Windows are widened by a
constant factor (virtual rehashing: the sorted arrays stay as they are) until
as many verified neighbours as asked for lie within the radius that the
windows stand for.

Vectors are dealt into blocks of bounded size, each with arrays of its own;
queries visit every block in batches, and the best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memtier.llm.staging import stage

#: Half window width for radius 1, and the share of lines on which a vector must collide.
#: A vector at the radius collides on 87 % of the lines on average, one at 1.5 times the radius on 68 %.
HALF_WINDOW, COLLISIONS = 1.5, 0.75
_FOUND = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()})


class CollisionIndex:
    """Vectors of one block under sorted random projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: int, seed: int):
        self._ids, self._vectors = ids, vectors
        self._lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], lines))
        projected = vectors @ self._lines
        self._order = np.argsort(projected, axis=0, kind="stable").T.copy()
        self._sorted = np.take_along_axis(projected.T, self._order, axis=1)
        self._needed = ceil(COLLISIONS * lines)
        self._usual = 0.0

    def nearest(self, query_id: int, query: np.ndarray, k: int, growth: float = 1.25) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of up to ``k`` neighbours other than ``query_id``, nearest first."""
        centres = query @ self._lines
        spread = max(float(np.abs(self._sorted - centres[:, None]).max()), 1e-300)
        # any start is right; one near the last query's radius saves steps
        radius = max(self._usual / growth**2 or self._start(centres, k), spread * 1e-6)
        low = np.array([np.searchsorted(line, c) for line, c in zip(self._sorted, centres, strict=True)])
        high = low.copy()
        hits = np.zeros(len(self._ids), np.int64)
        verified = np.full(len(self._ids), np.nan)
        others = self._ids != query_id
        while True:
            reach, fresh = HALF_WINDOW * radius, []
            for i, (line, centre) in enumerate(zip(self._sorted, centres, strict=True)):
                left, right = np.searchsorted(line, centre - reach), np.searchsorted(line, centre + reach, "right")
                fresh += [self._order[i, left : low[i]], self._order[i, high[i] : right]]
                low[i], high[i] = min(left, low[i]), max(right, high[i])
            hits += np.bincount(np.concatenate(fresh), minlength=len(hits))
            chosen = np.flatnonzero((hits >= self._needed) & np.isnan(verified) & others)
            apart = self._vectors[chosen] - query
            verified[chosen] = np.sqrt(np.einsum("ij,ij->i", apart, apart))
            if (verified <= radius).sum() >= k or reach > spread:
                self._usual = radius
                known = np.flatnonzero(~np.isnan(verified))
                best = known[np.lexsort((self._ids[known], verified[known]))[:k]]
                return self._ids[best], verified[best]
            radius *= growth

    def _start(self, centres: np.ndarray, k: int) -> float:
        """A radius below which no line has k vectors in its window."""
        ends = []
        for line, centre in zip(self._sorted, centres, strict=True):
            at = np.searchsorted(line, centre)
            around = np.sort(np.abs(line[max(0, at - k) : at + k] - centre))
            ends.append(around[min(k, len(around)) - 1])
        return float(min(ends)) / HALF_WINDOW


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 10, lines: int = 64, block_rows: int = 20_000, seed: int = 7
) -> DataFrame:
    """The ``k`` nearest found for each row that satisfies ``queries``, among all rows.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Returns
    query_id, rank (from 1), vec_id and score, the Euclidean distance in
    double precision; ties go to the smaller vec_id. Vectors that are null,
    empty, zero, or hold null or non-finite components take no part, nor do
    rows without an id. Vectors meet only those of their own length. Repeated
    rows count once. With fewer candidates than ``k``, all are returned.
    """
    given = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), queries.alias("asks"))
    usable = given.where(F.col("vec_id").isNotNull() & _usable(F.col("vector"))).distinct()
    rows = stage(usable, "vectors")
    blocks = max(1, ceil(rows.count() / block_rows))
    # blocks and their order depend on the rows alone, as the radius found for one query is where the next one starts
    block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).alias("block")
    stored = rows.select("vec_id", "vector", block, F.lit(0).alias("asks"))
    asked = rows.where("asks").select(
        "vec_id", "vector", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.lit(1)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, index = None, [], None
        for batch in batches:
            columns = [batch[c].to_numpy(zero_copy_only=False) for c in ("size", "block", "asks", "vec_id")]
            sizes, block_ids, asks, ids = columns
            offsets = np.concatenate(([0], np.cumsum(sizes)))
            flat = batch["vector"].flatten().to_numpy()
            edges = np.flatnonzero(np.diff(sizes) | np.diff(block_ids) | np.diff(asks)) + 1
            for low, high in zip([0, *edges], [*edges, len(ids)], strict=True):
                if low == high:
                    continue
                if at != (sizes[low], block_ids[low]):
                    at, parts, index = (sizes[low], block_ids[low]), [], None
                part = flat[offsets[low] : offsets[high]].reshape(high - low, -1)
                if not asks[low]:
                    parts.append((ids[low:high], part))
                    continue
                if index is None and parts:
                    index = CollisionIndex(*map(np.concatenate, zip(*parts, strict=True)), lines, seed)
                if index is not None:
                    for query_id, query in zip(ids[low:high].tolist(), part, strict=True):
                        found, scores = index.nearest(query_id, query, k)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(found), query_id)), pa.array(found), pa.array(scores)], schema=_FOUND
                        )

    local = (
        stored.union(asked)
        .withColumn("size", F.size("vector").cast("long"))
        .repartition("size", "block")
        .sortWithinPartitions("size", "block", "asks", "vec_id", "vector")
        .mapInArrow(search, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
