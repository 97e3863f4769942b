"""Naming the language of a text with a bidirectional recurrent network over bytes.

Two gated recurrent layers read every word, one from each end; together they
label every byte with a probability for each language. A document's
probabilities pool those of all its bytes. As a word is labelled by itself,
each distinct word is run once and counts as often as it occurs.

The network is trained here, in numpy, by backpropagation through time on a
bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Bytes that are read as one word; longer ones are cut.
WORD_BYTES = 24
_CACHED_WORDS = 1_000_000


def segments(text: str) -> list[bytes]:
    """The lower-cased words of a text in pieces of at most WORD_BYTES bytes."""
    words = text.lower().encode().split()
    if max(map(len, words), default=0) <= WORD_BYTES:
        return words
    return [w[i : i + WORD_BYTES] for w in words for i in range(0, len(w), WORD_BYTES)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class _Layer:
    """A gated recurrent layer over bytes: update gate, reset gate and candidate side by side."""

    def __init__(self, size: int, random: np.random.Generator):
        self.size = size
        self.weights = [
            (random.standard_normal((256, 3 * size)) * 0.3).astype(np.float32),
            (random.standard_normal((size, 3 * size)) / np.sqrt(size)).astype(np.float32),
        ]

    def forward(self, words: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte, shaped (length, words, size)."""
        taken, size = self.weights[0][words.T], self.size
        states = np.zeros((len(taken) + 1, words.shape[0], size), np.float32)
        for t, entered in enumerate(taken):
            carried = states[t] @ self.weights[1]
            gates = _sigmoid(entered[:, : 2 * size] + carried[:, : 2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            candidate = np.tanh(entered[:, 2 * size :] + reset * carried[:, 2 * size :])
            states[t + 1] = candidate + update * (states[t] - candidate)
            if trace is not None:
                trace.append((states[t], update, reset, candidate, carried[:, 2 * size :]))
        return states[1:]

    def backward(self, words: np.ndarray, trace: list, errors: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights, given the errors of all states."""
        gradient = [np.zeros_like(w) for w in self.weights]
        error = np.zeros_like(errors[0])
        for t in range(len(trace) - 1, -1, -1):
            before, update, reset, candidate, carried = trace[t]
            error = error + errors[t]
            to_candidate = error * (1 - update) * (1 - candidate**2)
            to_update = error * (before - candidate) * update * (1 - update)
            to_reset = to_candidate * carried * reset * (1 - reset)
            to_carried = np.hstack((to_update, to_reset, to_candidate * reset))
            np.add.at(gradient[0], words[:, t], np.hstack((to_update, to_reset, to_candidate)))
            gradient[1] += before.T @ to_carried
            error = error * update + to_carried @ self.weights[1].T
        return gradient


class ByteLabeller:
    """Labels each byte of a word with log probabilities of the languages."""

    def __init__(self, languages: list[str], size: int = 16, seed: int = 1):
        random = np.random.default_rng(seed)
        self.languages = languages
        self._ahead, self._back = _Layer(size, random), _Layer(size, random)
        self._out = (random.standard_normal((2 * size + 1, len(languages))) * 0.1).astype(np.float32)

    def label(self, words: np.ndarray, traces: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(states, log probabilities) by position and word; words are bytes of one length."""
        ahead = self._ahead.forward(words, traces and traces[0])
        back = self._back.forward(words[:, ::-1], traces and traces[1])[::-1]
        states = np.concatenate((ahead, back, np.ones((*ahead.shape[:2], 1), np.float32)), axis=2)
        scores = states @ self._out
        scores -= scores.max(axis=2, keepdims=True)
        return states, scores - np.log(np.exp(scores).sum(axis=2, keepdims=True))

    def train(self, words: list[bytes], labels: list[int], steps: int, batch: int = 256, seed: int = 2) -> None:
        """Adam on the mean cross-entropy over positions, by backpropagation through time."""
        random = np.random.default_rng(seed)
        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            by_length.setdefault(len(word), []).append(i)
        lengths = list(by_length)
        share = np.array([n * len(by_length[n]) for n in lengths], float)
        groups = {n: (np.frombuffer(b"".join(words[i] for i in g), np.uint8).reshape(-1, n), np.array([labels[i] for i in g])) for n, g in by_length.items()}
        weights = [*self._ahead.weights, *self._back.weights, self._out]
        means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, steps + 1):
            texts, wanted = groups[int(random.choice(lengths, p=share / share.sum()))]
            chosen = random.integers(0, len(texts), batch)
            texts, wanted, traces = texts[chosen], wanted[chosen], ([], [])
            states, scores = self.label(texts, traces)
            errors = np.exp(scores)
            errors[:, np.arange(batch), wanted] -= 1
            errors /= errors.shape[0] * batch
            to_states = errors @ self._out.T
            size = self._ahead.size
            gradients = [
                *self._ahead.backward(texts, traces[0], to_states[:, :, :size]),
                *self._back.backward(texts[:, ::-1], traces[1], to_states[::-1, :, size : 2 * size]),
                np.einsum("tbs,tbl->sl", states, errors),
            ]
            rate = 0.02 * (1 - (step - 1) / steps) + 1e-4
            for weight, gradient, mean, square in zip(weights, gradients, means, squares, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient**2 - square)
                weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """For each word the summed log probabilities of its bytes, and their number."""
        out = np.zeros((len(words), len(self.languages) + 1), np.float32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(sizes):
            same = np.flatnonzero(sizes == length)
            for part in range(0, len(same), 2048):
                chosen = same[part : part + 2048]
                joined = np.frombuffer(b"".join([words[i] for i in chosen]), np.uint8).reshape(-1, length)
                out[chosen, :-1] = self.label(joined)[1].sum(axis=0)
                out[chosen, -1] = length
        return out


class DocumentScorer:
    """Pools the labels of all bytes of a text, remembering words already run."""

    def __init__(self, model: ByteLabeller):
        self._model = model
        self._places: dict[bytes, int] = {}
        self._scores = np.zeros((0, len(model.languages) + 1), np.float32)

    def score(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, probability) of each text; UNKNOWN and 0 if it is null or has no letter."""
        if not self._model.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        documents = [segments(t) if t and any(map(str.isalpha, t)) else [] for t in texts]
        if len(self._places) > _CACHED_WORDS:
            self._places, self._scores = {}, self._scores[:0]
        fresh = list(set().union(*documents).difference(self._places))
        self._places.update(zip(fresh, range(len(self._places), len(self._places) + len(fresh)), strict=True))
        self._scores = np.concatenate((self._scores, self._model.word_scores(fresh)))
        out = []
        for words in documents:
            if not words:
                out.append((UNKNOWN, 0.0))
                continue
            places = np.fromiter(map(self._places.__getitem__, words), np.int64, len(words))
            *sums, count = self._scores[places].sum(axis=0, dtype=np.float64)
            pooled = np.exp(np.array(sums) / count)
            best = int(np.argmax(pooled))
            out.append((self._model.languages[best], float(pooled[best] / pooled.sum())))
        return out


def train_labeller(
    docs: DataFrame, learns: Column, per_language: int = 300, max_documents: int = 30_000, sample_chars: int = 3000, steps: int = 700
) -> ByteLabeller:
    """A network trained on the rows with a ``lang`` for which ``learns`` holds.

    The sample has at most ``per_language`` documents of each language and
    ``max_documents`` in all, picked by a hash of their text, and a stretch of
    at most ``sample_chars`` characters at a random place of each.
    """
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = (
        docs.where(learns & F.col("lang").isNotNull() & F.col("text").isNotNull())
        .select("lang", "doc_id", F.col("text").substr(start + 1, F.lit(sample_chars)).alias("stretch"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_language)
        .orderBy("place", "lang")
        .limit(max_documents)
        .collect()
    )
    rows = [(r["lang"], words) for r in rows if (words := segments(r["stretch"]))]
    languages = sorted({lang for lang, _ in rows})
    model = ByteLabeller(languages)
    if languages:
        pairs = [(word, languages.index(lang)) for lang, words in rows for word in words]
        model.train([w for w, _ in pairs], [label for _, label in pairs], steps)
    return model


def _identify(model: ByteLabeller):
    def identify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = DocumentScorer(model)
        for batch in texts:
            rows = []
            for part in range(0, len(batch), 1000):
                rows += scorer.score(batch.iloc[part : part + 1000].tolist())
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return F.pandas_udf(identify, "lang_pred string, score double")


def identify_languages(docs: DataFrame, learns: Column) -> DataFrame:
    """The language of every text, learnt from the documents for which ``learns`` holds.

    Takes ``doc_id``, ``text`` and ``lang``; other columns are ignored but for
    those in ``learns``. Returns doc_id, lang_pred, one of the languages of
    the training documents, and score, its pooled probability. A text that is
    null or has no letter is ``und`` with score 0, as are all if there is
    nothing to learn from. Repeated rows are kept; an empty table gives no
    rows.
    """
    identify = _identify(train_labeller(docs, learns))
    return docs.select("doc_id", identify("text").alias("found")).select("doc_id", "found.*")


def with_language(docs: DataFrame, least: float = 0.15) -> DataFrame:
    """The documents in a language the corpus names, with all their columns.

    Drops texts without letters and those whose language the network cannot
    tell: its probability is less than ``least`` of the way from chance to
    certainty. If no document names its language, all with letters stay.
    """
    model = train_labeller(docs, F.lit(True))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    chance = 1 / len(model.languages)
    return docs.where(_identify(model)("text")["score"] >= chance + least * (1 - chance))
