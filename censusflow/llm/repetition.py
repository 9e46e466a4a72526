"""Rules that tell repetitive and broken texts from prose.

What a text repeats is read from its suffix array over words.  Neighbours in
the array share the longest prefixes, so the larger of the two prefixes a
position shares with its neighbours is the longest repeated run that starts
there: the deepest prefix interval around it.  The union of these runs is what
the text repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import word_numbers

SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\x0c\r"
_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, longest_repeat long"


def longest_repeats(words: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run of words from there that
    also starts somewhere else in the text (the two may overlap)."""
    n = len(words)
    if n < 2:
        return np.zeros(n, np.int64)
    # ranks[k] orders the positions by their next 2**k words.
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
    while ranks[-1].max() + 1 < n:
        step = 1 << (len(ranks) - 1)
        after = np.zeros(n, np.int64)
        after[:max(0, n - step)] = ranks[-1][step:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)[1])
    order = np.argsort(ranks[-1])
    shared = np.zeros(n - 1, np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        a, b = order[:-1] + shared, order[1:] + shared
        inside = np.maximum(a, b) < n
        same = np.zeros(n - 1, bool)
        same[inside] = ranks[k][a[inside]] == ranks[k][b[inside]]
        shared += same.astype(np.int64) << k
    found = np.zeros(n, np.int64)
    found[order[:-1]] = shared
    found[order[1:]] = np.maximum(found[order[1:]], shared)
    return found


def measures(text: str | None, window: int = 8) -> tuple[int, int, int, int, int, int]:
    """Counts of a text: words, characters in words, symbols, lines with a word
    that equal an earlier line, words inside repeated runs of at least
    ``window`` words, and words of the longest repeat."""
    if not text:
        return 0, 0, 0, 0, 0, 0
    words = text.encode().split()
    n = len(words)
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    repeats = longest_repeats(word_numbers(words))
    at = np.flatnonzero(repeats >= window)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + repeats[at], -1)
    return (n, len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            int(np.count_nonzero(np.cumsum(edges))), int(repeats.max(initial=0)))


def with_repetition(documents: DataFrame, *, text: str = "text", window: int = 8, min_words: int = 20,
                    max_repeated_percent: int = 30, max_longest: int = 50) -> DataFrame:
    """``documents`` with the measures of each whole text and two verdicts.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` of them in repeated runs.  ``kept``: not failed, and no repeat is longer than
    ``max_longest`` words.  A null text counts as empty and so fails.  All rows
    and other columns stay; columns that have the names of the new ones are
    replaced."""
    @F.pandas_udf(_MEASURES)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in _MEASURES.split(", ")]
        for batch in batches:
            yield pd.DataFrame([measures(t, window) for t in batch], columns=names)

    names = [part.split()[0] for part in _MEASURES.split(", ")]
    rows = documents.select(F.struct("*").alias("row"), measured(text).alias("m"))
    failed = (F.col("m.n_words") < min_words) | (100 * F.col("m.n_repeat_words") > max_repeated_percent * F.col("m.n_words"))
    new = {name: F.col("m")[name] for name in names} | {"base_failed": failed, "kept": ~failed & (F.col("m.longest_repeat") <= max_longest)}
    return rows.select(*(F.col("row")[c].alias(c) for c in documents.columns if c not in new), *(c.alias(name) for name, c in new.items()))
