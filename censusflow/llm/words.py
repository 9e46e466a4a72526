"""Words and word shingles as 64-bit numbers, for use inside Python workers.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; the letters A to Z count as lower case.
"""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(29)


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, A to Z in lower case; none for null."""
    return text.encode().lower().split() if text else []


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _joined(parts) -> np.ndarray:
    total = np.uint64(0)
    with np.errstate(over="ignore"):
        for part in parts:
            total = (total ^ part) * _STEP
            total = (total ^ (total >> _SHIFT)) * _MIX
        return np.atleast_1d(total ^ (total >> _SHIFT))


def shingle_numbers(words: np.ndarray, size: int) -> np.ndarray:
    """One number for each run of ``size`` words, in text order.

    A text with fewer words has one shingle, the whole text; one without
    words has none."""
    if not len(words):
        return words
    if len(words) < size:
        return _joined(words)
    return _joined(words[i:len(words) - size + 1 + i] for i in range(size))
