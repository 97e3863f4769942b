"""Scoring texts by prediction by partial matching over bytes.

The model is a trie of byte contexts up to a fixed order, with the bytes that
followed each context in the training texts. A byte is coded in the longest
context that has it; every longer one adds the cost of an escape, estimated
from the number of distinct bytes seen there, and its bytes are excluded from
the shorter contexts. A text's score is the log10 probability of its bytes
and of its end.

Word counts of the training texts give a second, simpler score.

Both models grow with the corpus, so neither is broadcast. Documents are dealt
into blocks of bounded size, and each block gets the part of the models that
its own texts can reach.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memtier.llm.shingles import words_of
from memtier.llm.staging import stage

#: Stands before and after every text; no UTF-8 text has this byte.
EDGE = b"\xff"
SYMBOLS = 257
#: The end of a text among its words; no word has a space.
END = b" "
#: Kinds of rows of a block: words, grams by trie level from 1 up, contexts by level above
#: CONTEXTS, and texts, which come last.
WORDS, CONTEXTS, TEXTS = 0, 50, 100
_PIECE = 1 << 20


def _pieces(text: bytes, order: int) -> Iterator[bytes]:
    """The text and its end in parts of bounded size, each after ``order`` bytes of context."""
    padded = EDGE * order + text + EDGE
    for start in range(0, len(padded) - order, _PIECE):
        yield padded[start : start + _PIECE + order]


def _grams(pieces: list[bytes], order: int) -> np.ndarray:
    """Every byte of the pieces after its context, as one integer each."""
    joined = np.frombuffer(b"".join(pieces), np.uint8)
    kind = np.uint32 if order < 4 else np.uint64
    grams = np.zeros(len(joined) - order, kind)
    for i in range(order + 1):
        grams = (grams << kind(8)) | joined[i : len(joined) - order + i]
    inside = np.ones(len(grams), bool)
    for end in np.cumsum([len(p) for p in pieces])[:-1]:
        inside[end - order : end] = False
    return grams[inside]


class _Gathered:
    """What one block of texts has: words and grams with their counts in the training texts."""

    def __init__(self, order: int):
        self._order = order
        self._words, self._seen = Counter(), set()
        self._open: dict[bool, list[bytes]] = {True: [], False: []}
        self._size = {True: 0, False: 0}
        self._grams: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, text: bytes, learns: bool) -> None:
        words = [*words_of(text), END]
        (self._words if learns else self._seen).update(words)
        for piece in _pieces(text, self._order):
            self._open[learns].append(piece)
            self._size[learns] += len(piece)
            if self._size[learns] >= _PIECE:
                self._count(learns)

    def _count(self, learns: bool) -> None:
        if self._open[learns]:
            grams, counts = np.unique(_grams(self._open[learns], self._order), return_counts=True)
            self._grams.append((grams, counts * learns))
            self._open[learns], self._size[learns] = [], 0

    def rows(self) -> Iterator[tuple[int, np.ndarray | list[bytes], np.ndarray]]:
        """(kind, keys, counts): words, grams of the full order, and the contexts of every level."""
        self._count(True)
        self._count(False)
        words = [*self._words, *(self._seen - self._words.keys())]
        yield WORDS, words, np.fromiter(map(self._words.__getitem__, words), np.int64, len(words))
        grams, counts = (np.concatenate(x) for x in zip(*self._grams, strict=True))
        order = np.argsort(grams, kind="stable")
        firsts = np.flatnonzero(np.diff(grams[order], prepend=grams[order[0]] ^ 1))
        grams = grams[order][firsts].astype(np.int64)
        yield self._order + 1, grams, np.add.reduceat(counts[order], firsts)
        contexts = np.unique(grams >> 8)
        for k in range(self._order + 1, 0, -1):
            contexts = np.unique(contexts & ((1 << 8 * (k - 1)) - 1))
            yield CONTEXTS + k, contexts, np.zeros(len(contexts), np.int64)


class _Table:
    """Values by integer key, found by one look at a slot that the key's product picks."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(10, int(len(keys) * 8).bit_length())
        self._shift = np.uint64(64 - bits)
        self._keys, self._values = np.full(1 << bits, -1), np.zeros(1 << bits)
        slots = self._slots(keys)
        self._keys[slots], self._values[slots] = keys, values

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values, and the places of keys that lost their slot or have no value."""
        slots = self._slots(keys)
        return self._values[slots], np.flatnonzero(self._keys[slots] != keys)


class ContextTrie:
    """The counts of bytes after contexts, by level: level k has contexts of k - 1 bytes."""

    def __init__(self, levels: dict[int, tuple[np.ndarray, np.ndarray]], order: int):
        self._order, self._levels = order, []
        longer = None
        for k in range(order + 1, 0, -1):
            grams, counts = levels.get(k, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
            by_gram = np.argsort(grams)
            grams, counts = grams[by_gram], counts[by_gram]
            contexts, starts, kinds = np.unique(grams >> 8, return_index=True, return_counts=True)
            totals = np.add.reduceat(counts, starts) if len(starts) else np.zeros(0, np.int64)
            excluded = None
            if longer is not None and len(longer[0]):
                # bytes known to a longer context, as counted here
                at = np.searchsorted(grams, longer[0] & ((1 << 8 * k) - 1))
                excluded = np.add.reduceat(counts[at], longer[1])
            self._levels.append((k, grams, counts, contexts, totals, kinds, excluded))
            longer = (grams, starts)
        full = self._levels[0][1]
        self._known = _Table(full, self.log10_probability(full))

    @staticmethod
    def _find(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted value, -1 where it is missing."""
        if not len(values):
            return np.full(len(wanted), -1)
        at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
        return np.where(values[at] == wanted, at, -1)

    def log10_probability(self, grams: np.ndarray) -> np.ndarray:
        """Of the last byte of each gram after the bytes before it."""
        grams = grams.astype(np.int64)
        score, coded = np.zeros(len(grams)), np.zeros(len(grams), bool)
        node_before, kinds_before = np.full(len(grams), -1), np.zeros(1, np.int64)
        known = np.zeros(len(grams), np.int64)
        for k, all_grams, counts, contexts, totals, kinds, excluded in self._levels:
            tail = grams & ((1 << 8 * k) - 1)
            node, place = self._find(contexts, tail >> 8), self._find(all_grams, tail)
            reached, longer = node >= 0, node_before >= 0
            if not reached.any():
                continue
            total, new = np.where(reached, totals[node], 0), np.where(reached, kinds[node], 0)
            if excluded is not None:
                total = total - np.where(longer, excluded[node_before], 0)
                new = new - np.where(longer, kinds_before[node_before], 0)
            here = ~coded & (place >= 0)
            escapes = ~coded & (place < 0) & (new > 0)
            score[here] += np.log10(counts[place[here]] / (total + new)[here])
            score[escapes] += np.log10(new[escapes] / (total + new)[escapes])
            coded |= here
            known = np.where(reached, kinds[node], known)
            node_before, kinds_before = node, kinds
        score[~coded] -= np.log10(SYMBOLS - known[~coded])
        return score

    def score(self, texts: Iterable[bytes]) -> list[float]:
        """The log10 probability of each text."""
        out, batch, owners, size = [], [], [], 0

        def finish() -> None:
            grams = _grams(batch, self._order)
            each, open_places = self._known.look_up(grams)
            found, where = np.unique(grams[open_places], return_inverse=True)
            each[open_places] = self.log10_probability(found)[where]
            starts = np.concatenate(([0], np.cumsum([len(p) - self._order for p in batch])[:-1]))
            for owner, value in zip(owners, np.add.reduceat(each, starts).tolist(), strict=True):
                out[owner] += value
            batch.clear()
            owners.clear()

        for i, text in enumerate(texts):
            out.append(0.0)
            for piece in _pieces(text, self._order):
                batch.append(piece)
                owners.append(i)
                size += len(piece)
                if size >= _PIECE:
                    finish()
                    size = 0
        if batch:
            finish()
        return out


def _gather(order: int):
    schema = pa.schema({"block": pa.int64(), "kind": pa.int32(), "data": pa.binary(), "key": pa.int64(), "n": pa.int64()})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, _Gathered] = defaultdict(lambda: _Gathered(order))
        for batch in batches:
            for block, text, learns in zip(*(batch[c].to_pylist() for c in ("block", "text", "learns")), strict=True):
                blocks[block].add(text, learns)
        while blocks:
            block, gathered = blocks.popitem()
            for kind, keys, counts in gathered.rows():
                for part in range(0, len(keys), 100_000):
                    key = pa.array(keys[part : part + 100_000])
                    none = pa.nulls(len(key))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(key), block)),
                            pa.array(np.full(len(key), kind, np.int32)),
                            *((key, none.cast(pa.int64())) if kind == WORDS else (none.cast(pa.binary()), key)),
                            pa.array(counts[part : part + 100_000]),
                        ],
                        schema=schema,
                    )

    return gather


def _score(order: int, tokens: int, distinct: int):
    unknown = -np.log10(tokens + distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, trie, words = None, defaultdict(list), None, {}
        for batch in batches:
            blocks, kinds, counts = (batch[c].to_numpy() for c in ("block", "kind", "n"))
            edges = np.flatnonzero(np.diff(blocks) | np.diff(kinds)) + 1
            for low, high in zip([0, *edges], [*edges, len(blocks)], strict=True):
                if low == high:
                    continue
                if block != blocks[low]:
                    block, parts, trie, words = blocks[low], defaultdict(list), None, {}
                data, keys = (batch[c].slice(low, high - low) for c in ("data", "key"))
                if kinds[low] == WORDS:
                    scores = np.log10(counts[low:high] + 1) + unknown
                    words.update(zip(data.to_pylist(), scores.tolist(), strict=True))
                    continue
                if kinds[low] != TEXTS:
                    parts[int(kinds[low])].append((keys.to_numpy(), counts[low:high]))
                    continue
                if trie is None:
                    levels = {k: tuple(map(np.concatenate, zip(*p, strict=True))) for k, p in parts.items()}
                    trie, parts = ContextTrie(levels, order), defaultdict(list)
                texts = data.to_pylist()
                rows = []
                for text, whole in zip(texts, trie.score(texts), strict=True):
                    each = np.fromiter(map(words.__getitem__, [*words_of(text), END]), np.float64)
                    rows.append((len(each), int((each > unknown + 1e-12).sum()), float(each.sum()), whole))
                columns = [pa.array(c) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(counts[low:high] == 1), *columns],
                    ["doc_id", "learns", "n_tokens", "n_known", "base_score", "score"],
                )

    return score


def score_texts(docs: DataFrame, learns: Column, order: int = 4, block_bytes: int = 24 << 20) -> DataFrame:
    """Scores every text by models of the texts for which ``learns`` holds.

    Takes ``doc_id`` and ``text``; other columns are ignored but for those in
    ``learns``. Returns doc_id, learns, n_tokens (words and the end),
    n_known (those in the training texts), train_tokens, base_score (log10
    probability of the words by counts, with one added to each) and score
    (log10 probability of the bytes). A null text counts as empty, which has
    only its end; where ``learns`` is null a text is not learnt. Repeated rows
    are learnt and scored each. Without training texts all bytes are equally
    likely. An empty table gives no rows.
    """
    given = docs.select(
        "doc_id",
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
        F.coalesce(learns, F.lit(False)).alias("learns"),
    )
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    given = given.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(ceil(size / block_bytes) or 1)))

    dealt = given.select("block", "text", "learns").repartition("block")
    gathered = stage(dealt.mapInArrow(_gather(order), "block long, kind int, data binary, key long, n long"), "block-counts")
    counts = stage(
        gathered.where(F.col("kind") < CONTEXTS).groupBy("kind", "data", "key").agg(F.sum("n").alias("n")).where("n > 0"),
        "corpus-counts",
    )
    tokens, distinct = counts.where(F.col("kind") == WORDS).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    tail = lambda k: F.col("key").bitwiseAND(F.lit((1 << 8 * k) - 1))
    levels = F.array(*(F.struct(F.lit(k).alias("kind"), tail(k).alias("key")) for k in range(1, order + 2)))
    trie = (
        counts.where(F.col("kind") == order + 1)
        .select("n", F.explode(levels).alias("gram"))
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .select("gram.kind", F.shiftright("gram.key", 8).alias("context"), "gram.key", "n")
    )
    reached = gathered.where(F.col("kind") > CONTEXTS).select(
        "block", (F.col("kind") - CONTEXTS).alias("kind"), F.col("key").alias("context")
    )
    grams = reached.join(trie, ["kind", "context"]).select("block", "kind", F.lit(None).cast("binary").alias("data"), "key", "n")
    words = (
        gathered.where(F.col("kind") == WORDS)
        .select("block", "data")
        .join(counts.where(F.col("kind") == WORDS).select("data", "n"), "data", "left")
        .select("block", F.lit(WORDS), "data", F.lit(0).cast("long"), F.coalesce("n", F.lit(0)))
    )
    texts = given.select("block", F.lit(TEXTS), "text", F.col("doc_id").cast("long"), F.col("learns").cast("long"))
    scored = (
        grams.union(words)
        .union(texts)
        .repartition("block")
        .sortWithinPartitions("block", "kind")
        .mapInArrow(
            _score(order, tokens, distinct),
            "doc_id long, learns boolean, n_tokens long, n_known long, base_score double, score double",
        )
    )
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))
