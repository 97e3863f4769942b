"""Words and word shingles of UTF-8 text, computed on bytes.

``bytes.lower`` changes A-Z only and ``bytes.split`` parts words at space and
\\x09-\\x0D only, whatever the locale.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def words_of(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a text; none for a null text."""
    return text.lower().split() if text else []


def shingles_of(words: list[bytes], length: int) -> Iterator[bytes]:
    """All runs of ``length`` words, joined by spaces, repeats included.

    Fewer words give one shingle, the whole sequence; no words give none.
    """
    if not words:
        return
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    reach = min(length, len(words)) - 1
    for start, end in zip(starts[: len(words) - reach].tolist(), ends[reach:].tolist(), strict=True):
        yield joined[start:end]
