"""Finding credentials in whole texts.

An Aho-Corasick automaton over the words that announce a credential
(``password``, ``AKIA``, ``ghp_``, ...) reads each text once; regular
expressions are tried only where it hits, anchored there. Tokens that carry a
checksum are kept only if it holds. Runs of hexadecimal digits have no
announcing word and are found by one pass of their own.

Spans are counted in code points, end exclusive.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

_KEYWORDS = {word: "assign" for word in ("password", "passwd", "secret", "token", "apikey", "api_key")}
_KEYWORDS |= {"akia": "access", "npm_": "npm"} | {f"gh{c}_": "github" for c in "pousr"}


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in _KEYWORDS.items():
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def checksum_holds(body: str, check: str) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` in base 62, as such tokens carry it."""
    value = 0
    for c in check:
        value = value * 62 + _BASE62.index(c)
    return value == zlib.crc32(body.encode())


def find_secrets(text: str, keywords: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every credential, by start and then by kind."""
    spans = [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    lowered = text.lower()
    if len(lowered) != len(text):  # some capitals have a longer lower case
        lowered = text.translate(_LOWER)
    done = {"assign": 0, "access": 0}
    for last, (kind, length) in keywords.iter(lowered):
        start = last + 1 - length
        if start < done.get(kind, 0):
            continue
        if kind in done:
            match = (_ASSIGN if kind == "assign" else _ACCESS).match(text, start)
            if match:
                done[kind] = match.end()
                if len(match[2]) >= 12 if kind == "assign" else len(match[0]) >= 18:
                    spans.append((start, match.end(), kind))
        elif (match := _CHECKED.match(text, start)) and checksum_holds(match[1], match[2]):
            spans.append((start, match.end(), kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    keywords = _automaton()
    for batch in texts:
        rows = []
        for text in batch:
            spans = find_secrets(text, keywords)
            counts = [sum(s[2] == kind for s in spans) for kind in BASE_KINDS]
            listed = [f"{kind}:{start}:{end}" for start, end, kind in spans]
            base = [s for s, (_, _, kind) in zip(listed, spans, strict=True) if kind in BASE_KINDS]
            rows.append((*counts, ",".join(base), ",".join(listed)))
        yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_spans", "spans"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document with the credentials in its text.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns doc_id,
    n_assign, n_access, n_hex, base_spans (the spans of these three kinds)
    and spans (also tokens whose checksum holds), each span as
    kind:start:end, joined by commas. Null and empty texts have none;
    repeated rows are kept; an empty table gives no rows.
    """
    scan = F.pandas_udf(_scan, "n_assign long, n_access long, n_hex long, base_spans string, spans string")
    found = docs.select("doc_id", scan(F.coalesce("text", F.lit(""))).alias("found"))
    return found.select("doc_id", "found.*")
