"""Scoring texts for abuse by a learnt lexicon that also catches misspellings.

The lexicon holds words and word stems that labelled toxic documents use far
more often than others. Words of a text are matched exactly or within one
edit: a Levenshtein automaton of the word runs over tries of the lexicon. Terms
that are alike but for one letter share a trie, and a word is looked for in
those that it may match. Words that clean documents keep using at least as
often as toxic ones are no misspellings. A term counts less where it
stands between quotation marks, as quoting abuse is not abuse. Weights of
terms, of their misspellings and of the whole come from the labels.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPENING, CLOSING = "\"“„«‹'‘", "\"”“»›'’"
WINDOW = 8
QUOTED = 0.3
STEM = "*"
_EDGES = string.punctuation + OPENING + CLOSING + "…–—¿¡"
_SHORTEST, _STEM_LENGTHS = 4, range(5, 9)


class LexiconTrie:
    """Words and stems in a trie, matched by a bit-parallel Levenshtein automaton.

    A stem matches a word that begins with it. Its last letter has to be there,
    as without that a shorter stem would match, which may be a harmless one.
    """

    def __init__(self, terms: list[str]):
        self._root: dict = {}
        for term in terms:
            node = self._root
            for c in [*term[:-2], term[-2:]] if term.endswith(STEM) else term:
                node = node.setdefault(c, {})
            node[""] = term

    def within(self, word: str, edits: int) -> list[tuple[int, str]]:
        """(edits, term) for every term at most ``edits`` edits from the word.

        Bit i of state e says that i letters of the word are read with e edits.
        """
        places: dict[str, int] = defaultdict(int)
        for i, c in enumerate(word):
            places[c] |= 1 << i
        full, done = (1 << (len(word) + 1)) - 1, 1 << len(word)
        found, open_nodes = [], [(self._root, tuple((2 << e) - 1 & full for e in range(edits + 1)))]
        while open_nodes:
            node, states = open_nodes.pop()
            for c, child in node.items():
                if not c:
                    best = next((e for e, state in enumerate(states) if state & done), None)
                    if best is not None:
                        found.append((best, child))
                    continue
                same, after, before = places.get(c[0], 0), [], 0
                if len(c) > 1:
                    best = next((e for e, state in enumerate(states) if state & same), None)
                    if best is not None:
                        found.append((best, child[""]))
                    continue
                for e, state in enumerate(states):
                    state = (state & same) << 1
                    if e:
                        state |= before | before << 1 | after[-1] << 1
                    before = states[e]
                    after.append(state & full)
                if after[-1]:
                    open_nodes.append((child, tuple(after)))
        return found


@dataclass
class Hit:
    """A lexicon term in a text: exactly or misspelt, by which word, and whether quoted."""

    term: str
    misspelt: bool
    word: str
    quoted: bool


def _one_less(word: str, kept: int = 0) -> list[str]:
    """The word, and the word without any one of its letters but for the last ``kept``."""
    return [word, *[word[:i] + word[i + 1 :] for i in range(len(word) - kept)]]


def _tries(keys: dict[str, list[str]]) -> dict[str, LexiconTrie]:
    """For each key a trie of the terms that have it."""
    terms = defaultdict(set)
    for term, each in keys.items():
        for key in each:
            terms[key].add(term)
    return {key: LexiconTrie(sorted(each)) for key, each in terms.items()}


@dataclass
class Matcher:
    """Finds lexicon terms in texts, remembering words it has judged."""

    terms: list[str]
    misspelt: dict[str, float]
    ordinary: frozenset[str] = frozenset()
    _clean: set[str] = field(default_factory=set)
    _hits: dict[str, tuple[str, bool, str]] = field(default_factory=dict)

    def __post_init__(self):
        self._words = frozenset(t for t in self.terms if not t.endswith(STEM))
        self._stems = frozenset(t[:-1] for t in self.terms if t.endswith(STEM))
        # a word and a term within one edit are alike once each has lost a letter at most
        self._word_tries = _tries({t: _one_less(t) for t in self.misspelt if not t.endswith(STEM)})
        self._stem_tries = _tries({t: _one_less(t[:-1], 1) for t in self.misspelt if t.endswith(STEM)})

    def _nearest(self, word: str) -> str | None:
        """The term within one edit whose misspellings weigh most, whole words first."""
        keys = _one_less(word)
        if self._word_tries.keys().isdisjoint(keys):
            if not self._stem_tries:
                return None
            # a stem stands in the word with its own length, or with one letter more or less
            ends = range(_STEM_LENGTHS.start - 1, min(_STEM_LENGTHS.stop, len(word)) + 1)
            keys = [key for end in ends for key in _one_less(word[:end], 1)]
            if self._stem_tries.keys().isdisjoint(keys):
                return None
        tries = [t[key] for t in (self._word_tries, self._stem_tries) for key in keys if key in t]
        near = {term for trie in tries for _, term in trie.within(word, 1)}
        return max(near, key=lambda t: (not t.endswith(STEM), self.misspelt[t], t), default=None)

    def _judge(self, token: str) -> tuple[str, bool, str] | None:
        word = token.strip(_EDGES)
        if word in self._words:
            return word, False, word
        if self._stems:
            for length in _STEM_LENGTHS:
                if word[:length] in self._stems and len(word) >= length:
                    return word[:length] + STEM, False, word
        near = None if word in self.ordinary else self._nearest(word)
        return (near, True, word) if near else None

    def find(self, text: str | None) -> tuple[list[Hit], int]:
        """The terms of a text and its number of words."""
        tokens = (text or "").lower().split()
        distinct = set(tokens)
        for token in distinct.difference(self._clean, self._hits):
            judged = self._judge(token)
            if judged:
                self._hits[token] = judged
            else:
                self._clean.add(token)
        if len(self._clean) > 1_000_000:
            self._clean.clear()
        if self._hits.keys().isdisjoint(distinct):
            return [], len(tokens)
        places = [i for i, token in enumerate(tokens) if token in self._hits]
        return [Hit(*self._hits[tokens[i]], _is_quoted(tokens, i)) for i in places], len(tokens)


def _is_quoted(tokens: list[str], place: int) -> bool:
    """Whether a quotation opens and closes around a word within the context window."""
    opens = any(t[0] in OPENING for t in tokens[max(0, place - WINDOW) : place + 1])
    return opens and any(t.rstrip(".,;:!?")[-1:] in tuple(CLOSING) for t in tokens[place : place + WINDOW + 1])


@dataclass
class ToxicityModel:
    """Weights of terms, of their misspellings, and of what a document adds up to."""

    exact: dict[str, float]
    misspelt: dict[str, float]
    ordinary: frozenset[str]
    final: np.ndarray

    def matcher(self) -> Matcher:
        return Matcher(list(self.exact), self.misspelt, self.ordinary)

    def features(self, hits: list[Hit], words: int) -> list[float]:
        strongest: dict[str, float] = defaultdict(float)
        for hit in hits:
            weight = (self.misspelt if hit.misspelt else self.exact).get(hit.term, 0.0)
            strongest[hit.term] = max(strongest[hit.term], weight * (QUOTED if hit.quoted else 1.0))
        total = sum(strongest.values())
        return [1.0, total, total / (1.0 + log1p(words)), log1p(words) / 10]

    def score(self, hits: list[Hit], words: int) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.features(hits, words), self.final), -30, 30))))


def _fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Newton's method on the penalised logistic loss."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        curve = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curve, features.T @ (p - labels) + ridge * weights)
    return weights


def _terms_of(text: str | None) -> set[str]:
    words = {t.strip(_EDGES) for t in (text or "").lower().split()}
    words = {w for w in words if _SHORTEST <= len(w) <= 40 and w.isalpha()}
    return words | {w[:n] + STEM for w in words for n in _STEM_LENGTHS if len(w) > n}


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            counts[toxic].update(_terms_of(text))
    terms = list(counts[0].keys() | counts[1].keys())
    for part in range(0, len(terms), 100_000):
        chosen = terms[part : part + 100_000]
        yield pd.DataFrame({"term": chosen, "clean": [counts[0][t] for t in chosen], "toxic": [counts[1][t] for t in chosen]})


def _log_odds(toxic: float, clean: float, n_toxic: int, n_clean: int) -> float:
    return log((toxic + 0.5) / (n_toxic + 1)) - log((clean + 0.5) / (n_clean + 1))


def _lexicon(counts: list[tuple[str, int, int]], n_toxic: int, n_clean: int, least_odds: float) -> dict[str, float]:
    """Terms with their log odds; a stem only if it gathers several words."""
    kept = {t: (toxic, _log_odds(toxic, clean, n_toxic, n_clean)) for t, toxic, clean in counts}
    kept = {t: x for t, x in kept.items() if x[1] >= least_odds}
    covered: dict[str, int] = defaultdict(int)
    for term, (toxic, _) in kept.items():
        word = term.rstrip(STEM)
        for n in _STEM_LENGTHS:
            if len(word) > n or len(word) == n and not term.endswith(STEM):
                covered[word[:n] + STEM] = max(covered[word[:n] + STEM], toxic)
    return {t: odds for t, (toxic, odds) in kept.items() if not t.endswith(STEM) or covered[t] < 0.8 * toxic}


def train_toxicity(
    docs: DataFrame, labels: DataFrame, learns: Column, per_label: int = 6000, max_terms: int = 2000, least_odds: float = 2.5
) -> ToxicityModel | None:
    """A model of the labelled documents for which ``learns`` holds; None without both labels.

    The sample has at most ``per_label`` documents of each label, picked by a
    hash of their id; the lexicon has at most ``max_terms`` terms.
    """
    known = (
        labels.where(learns & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .distinct()
    )
    # every task keeps its smallest hashes only
    smallest = lambda toxic: known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
    session = docs.sparkSession
    chosen = session.createDataFrame(smallest(0).collect() + smallest(1).collect(), "doc_id long, toxic int")  # bounded, so it can be broadcast
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    n_clean, n_toxic = sizes[0], sizes[1]
    counts = (
        texts.mapInPandas(_count_terms, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= 3) & (F.col("toxic") / n_toxic > F.exp(F.lit(least_odds)) * F.col("clean") / n_clean))
        .orderBy(F.desc("toxic"), "term")
        .limit(4 * max_terms)
        .collect()
    )
    exact = _lexicon([(r["term"], r["toxic"], r["clean"]) for r in counts], n_toxic, n_clean, least_odds)
    exact = dict(sorted(exact.items(), key=lambda x: (-x[1], x[0]))[:max_terms])
    draft = ToxicityModel(exact, exact, frozenset(), np.zeros(4))

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = draft.matcher()
        for batch in batches:
            found = [matcher.find(text) for text in batch["text"]]
            hits = [sorted({(h.term, h.misspelt, h.word, h.quoted) for h in each}) for each, _ in found]
            yield pd.DataFrame({"toxic": batch["toxic"], "words": [n for _, n in found], "hits": hits})

    schema = "toxic int, words long, hits array<struct<term: string, misspelt: boolean, word: string, quoted: boolean>>"
    rows = texts.mapInPandas(match, schema).collect()
    uses = Counter(x for r in rows for x in {(h["word"], r["toxic"]) for h in r["hits"] if h["misspelt"]})
    known = {word for (word, toxic), n in uses.items() if not toxic and n >= 3}
    ordinary = frozenset(w for w in known if _log_odds(uses[w, 1], uses[w, 0], n_toxic, n_clean) <= 0)
    hits = [[Hit(*h) for h in r["hits"] if not h["misspelt"] or h["word"] not in ordinary] for r in rows]
    near = Counter(x for r, each in zip(rows, hits, strict=True) for x in {(h.term, r["toxic"]) for h in each if h.misspelt})
    misspelt = {}
    for term, odds in exact.items():
        # without a misspelling in clean documents it weighs a little less than the term itself
        found = _log_odds(near[term, 1] + 0.5, near[term, 0], n_toxic, n_clean) if near[term, 0] else odds
        misspelt[term] = 0.8 * max(0.0, min(found, odds))
    model = ToxicityModel(exact, misspelt, ordinary, np.zeros(4))
    features = np.array([model.features(each, r["words"]) for r, each in zip(rows, hits, strict=True)])
    model.final = _fit_logistic(features, np.array([r["toxic"] for r in rows], float))
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, learns: Column) -> DataFrame:
    """The toxicity of every text, learnt from ``labels``.

    Takes ``doc_id`` and ``text`` of documents, ``doc_id`` and ``toxic`` (0 or
    1) of labels; other columns are ignored. ``learns`` selects the labels to
    learn from. Returns doc_id and score, a probability. Null and empty texts
    get the score of a text without words. Repeated rows are kept. Without
    labels of both kinds every score is 0. An empty table gives no rows.
    """
    model = train_toxicity(docs, labels, learns)
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = model.matcher()
        for batch in texts:
            yield pd.Series([model.score(*matcher.find(text)) for text in batch], dtype=float)

    return docs.select("doc_id", F.pandas_udf(score, "double")("text").alias("score"))
