"""Sharding a corpus into parts of nearly equal bytes, equal texts kept together.

Best-fit decreasing: groups enter, largest first, the shard with the least
room that still holds them. The open shards stand in a balanced search tree
ordered by room, so each placement takes logarithmic time.

A corpus has too many groups to place one by one. Groups above a small
fraction of a shard are few by arithmetic and are placed singly; the others
are dealt by hash into a fixed number of bundles, which are placed like
groups. What reaches the Spark driver is bounded by the number of shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memtier.llm.staging import stage

ROW_OVERHEAD = 16


class _Node:
    __slots__ = ("key", "left", "priority", "right")

    def __init__(self, key: tuple[int, int]):
        self.key, self.priority = key, hash((key[1], 0x9E3779B9, key[0]))
        self.left: _Node | None = None
        self.right: _Node | None = None


def _split(node: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
    """The parts of a tree with keys below ``key`` and from ``key`` on."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, rest = _split(node.right, key)
        return node, rest
    rest, node.left = _split(node.left, key)
    return rest, node


def _merge(low: _Node | None, high: _Node | None) -> _Node | None:
    if low is None or high is None:
        return low or high
    if low.priority > high.priority:
        low.right = _merge(low.right, high)
        return low
    high.left = _merge(low, high.left)
    return high


class RoomTree:
    """Bins ordered by remaining room, in a search tree balanced by hashed priorities."""

    def __init__(self):
        self._root: _Node | None = None

    def add(self, room: int, bin_id: int) -> None:
        low, high = _split(self._root, (room, bin_id))
        self._root = _merge(_merge(low, _Node((room, bin_id))), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Removes and returns the (room, bin) with the least room of ``size`` or more."""
        node, best = self._root, None
        while node:
            if node.key[0] >= size:
                best, node = node.key, node.left
            else:
                node = node.right
        if best:
            low, high = _split(self._root, best)
            self._root = _merge(low, _split(high, (best[0], best[1] + 1))[1])
        return best


def best_fit_decreasing(sizes: list[int], capacity: int, max_bins: int | None = None) -> list[int] | None:
    """The bin of each size; sizes must come in decreasing order.

    A size above ``capacity`` gets a bin of its own. None if more than
    ``max_bins`` bins would be needed.
    """
    rooms, used, out = RoomTree(), 0, []
    for size in sizes:
        found = rooms.take_tightest(size)
        if found is None:
            if used == max_bins:
                return None
            found, used = (max(capacity, size), used), used + 1
        rooms.add(found[0] - size, found[1])
        out.append(found[1])
    return out


def pack_evenly(sizes: list[int], bins: int, steps: int = 14) -> list[int]:
    """Bins 0 to ``bins`` - 1 of nearly equal fill for sizes in decreasing order.

    Sizes above an even share keep a bin each. The rest is packed at the
    smallest capacity, found by bisection, at which best fit needs no
    further bin.
    """
    total, alone = sum(sizes), 0
    while alone < min(len(sizes), bins - 1) and sizes[alone] * (bins - alone) > total:
        total -= sizes[alone]
        alone += 1
    rest, left = sizes[alone:], bins - alone
    if not rest:
        return list(range(alone))
    low = max(-(-total // left), rest[0])
    high = low + rest[0]
    placed = best_fit_decreasing(rest, high, left)
    for _ in range(steps):
        if low >= high:
            break
        capacity = (low + high) // 2
        tried = best_fit_decreasing(rest, capacity, left)
        if tried is None:
            low = capacity + 1
        else:
            placed, high = tried, capacity
    return [*range(alone), *(alone + b for b in placed)]


def _measured(docs: DataFrame, *kept: Column | str) -> DataFrame:
    """What packing needs to know of every row, beside the columns kept, in a table of its own."""
    text = F.coalesce("text", F.lit(""))
    return stage(
        docs.select(
            *kept,
            (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_group"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "sharding",
    )


def shard_by_bytes(docs: DataFrame, shards: int = 40, grain: int = 250) -> DataFrame:
    """Puts every document into one of ``shards`` shards of nearly equal bytes.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns doc_id,
    size (UTF-8 bytes plus a fixed overhead), text_crc32, shard and slot, the
    gapless position within the shard.

    Documents of equal text share a shard; a null text counts as empty (its
    checksum is 0). A group larger than an even share has a shard to itself,
    beside which the others are even. With fewer groups than shards some
    shards stay empty. Repeated rows and null ids are placed like others. An
    empty table gives no rows. ``grain`` is the number of the smallest singly
    placed groups that fill a shard.
    """
    placed = _placed(_measured(docs, "doc_id"), shards, grain)
    numbered = _with_slots(placed.withColumn("task", F.shiftright("row", 33)))
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot")


def sharded_documents(docs: DataFrame, shards: int = 40, grain: int = 250, seed: int = 42) -> DataFrame:
    """The documents themselves with their shards, in a seeded random order within each.

    Keeps all columns and adds size, text_crc32, shard and slot, as
    ``shard_by_bytes`` defines them; columns that had these names give way.
    Repetitions of a document share a shard but lie scattered over it.
    """
    taken = ("size", "text_crc32", "shard", "slot")
    placed = _placed(_measured(docs, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")), shards, grain)
    # each shard is ordered in 1024 ranges of the hash, so no task sees a whole shard
    drawn = placed.withColumn("row", F.xxhash64("row", F.lit(seed)))
    numbered = _with_slots(drawn.withColumn("task", F.shiftright("row", 54)))
    return numbered.select(*(F.col(f"document.`{c}`") for c in docs.columns if c.lower() not in taken), *taken)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes one folder for each shard; its files, by name, hold the documents in order of slot."""
    in_order = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    in_order.write.partitionBy("shard").parquet(path)


def _placed(rows: DataFrame, shards: int, grain: int) -> DataFrame:
    """Adds ``shard`` to measured rows."""
    bundles = shards * grain
    groups = rows.groupBy("text_group").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    single = F.col("size") > total / bundles
    items = (
        groups.select(
            "size",
            F.when(single, F.col("text_group")).alias("single"),
            F.when(~single, F.pmod("text_group", F.lit(bundles))).alias("bundle"),
        )
        .groupBy("single", "bundle")
        .agg(F.sum("size").alias("size"))
        .collect()
    )
    items.sort(key=lambda r: (-r["size"], r["bundle"] is None, r["bundle"] or r["single"] or 0))
    places = list(zip(items, pack_evenly([r["size"] for r in items], shards), strict=True))

    session = rows.sparkSession
    alone = session.createDataFrame(
        [(r["single"], s) for r, s in places if r["bundle"] is None], "text_group long, single_shard int"
    )
    bundled = session.createDataFrame(
        [(r["bundle"], s) for r, s in places if r["bundle"] is not None], "bundle long, bundle_shard int"
    )
    return (
        rows.withColumn("bundle", F.pmod("text_group", F.lit(bundles)))
        .join(F.broadcast(alone), "text_group", "left")
        .join(F.broadcast(bundled), "bundle", "left")
        .withColumn("shard", F.coalesce("single_shard", "bundle_shard"))
        .drop("text_group", "bundle", "single_shard", "bundle_shard")
    )


def _with_slots(placed: DataFrame) -> DataFrame:
    """Numbers the rows of each shard from 0.

    The rows that share ``task``, at first that of the scan, are numbered
    together by ``row``, after those of lower tasks, so no task sees a whole
    shard.
    """
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "task")
        .agg(F.count("*").alias("n"))
        .select("shard", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "task").orderBy("row")
    return placed.join(starts, ["shard", "task"]).withColumn(
        "slot", F.col("start") + F.row_number().over(within) - F.lit(1)
    )
