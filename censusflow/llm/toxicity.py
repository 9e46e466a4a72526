"""A toxicity score for documents from how well their words compress.

Two zstandard dictionaries are trained, one on what toxic texts say and others
don't, one on ordinary text.  A word that compresses much better with the first
than with the second speaks for a toxic text; how much each pair of compressed
lengths speaks for it, and how much of that makes a text toxic, is calibrated
on labelled texts.  Characters are written as two-byte codes first, so that a
shared stem of a few letters is long enough for the compressor to use.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import shingle_numbers, split_words, word_numbers

EXAMPLES = 2000  # labelled texts of either label a model is made from at most
LONGEST_EXAMPLE = 100_000  # characters; longer texts are scored but not learnt from
_DICTIONARY = 4096
_WINDOW = re.compile(r"[^\W\d_]{1,24}")  # runs of letters; longer ones make several windows
_STEMS = range(4, 13)
_KEPT_WORDS = 400_000
_LEVEL = 6


def windows(text: str | None) -> list[str]:
    return _WINDOW.findall((text or "").lower())


def _coded(word: str) -> bytes:
    return b"".join(xxhash.xxh3_64_digest(c.encode("utf-8", "replace"))[:2] for c in " " + word)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(_LEVEL, min_match=5, write_content_size=False, write_dict_id=False, write_checksum=False)
    trained = zstandard.ZstdCompressionDict(dictionary)
    trained.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=trained, compression_params=settings)


@dataclass
class ToxicityModel:
    toxic: bytes  # dictionaries
    ordinary: bytes
    evidence: dict[tuple[int, int], float]  # by compressed lengths, ordinary and toxic
    weights: np.ndarray  # of ``measures``
    words: dict[str, float] = field(default_factory=dict)  # what is known so far

    def __post_init__(self):
        self.compressors = [_compressor(d) for d in (self.ordinary, self.toxic)] if self.toxic else []

    def lengths(self, word: str) -> tuple[int, int]:
        coded = _coded(word)
        ordinary, toxic = (len(c.compress(coded)) for c in self.compressors)
        return ordinary, toxic

    def _speaks(self, word: str) -> float:
        if len(self.words) >= _KEPT_WORDS:
            self.words.clear()
        found = self.words[word] = self.evidence.get(self.lengths(word), 0.0)
        return found

    def measures(self, text: str | None) -> np.ndarray:
        """1, the evidence for its length in two ways, and the length."""
        found, known = windows(text), self.words
        total = 0.0
        for word in found:
            value = known.get(word)
            total += self._speaks(word) if value is None else value
        n = len(found)
        return np.array([1.0, total / (n + 100) ** 0.5, total / (n + 30), np.log1p(n) / 10])

    def score(self, text: str | None) -> float:
        """From 0 to 1, higher if label 1 is likelier."""
        if not self.compressors:
            return float(self.weights[0])
        return float(1 / (1 + np.exp(-np.clip(self.measures(text) @ self.weights, -30, 30))))


def _telling_stems(toxic: list[set[str]], ordinary: list[set[str]]) -> Counter:
    """Word beginnings that many toxic texts have and few others, with their counts."""
    def beginnings(texts):
        return Counter(b for words in texts for b in {w[:n] for w in words for n in _STEMS if len(w) >= n})

    in_toxic, in_ordinary = beginnings(toxic), beginnings(ordinary)
    telling = {b for b, n in in_toxic.items() if n >= max(2, 0.02 * len(toxic)) and n * len(ordinary) >= 5 * len(toxic) * (in_ordinary[b] + 1)}
    stems: Counter = Counter()
    for word, n in Counter(w for words in toxic for w in words).items():
        if own := [word[:k] for k in _STEMS if word[:k] in telling]:
            most = max(in_toxic[b] for b in own)
            stems[max((b for b in own if in_toxic[b] >= 0.8 * most), key=len)] += n
    return stems


def _trained(said: Counter) -> bytes:
    """A dictionary for what is said, as often as it is said."""
    words = sorted(said)
    share = np.array([said[w] for w in words], float)
    draws = np.random.default_rng(3).choice(len(words), (4000, 12), p=share / share.sum())
    coded = [_coded(w) for w in words]
    return zstandard.train_dictionary(_DICTIONARY, [b"".join(coded[i] for i in draw) for draw in draws]).as_bytes()


def _fitted(x: np.ndarray, y: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (importance * (y - p)) - 0.01 * w
        w += np.linalg.solve((x * (importance * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), slope)
    return w


def _without_copies(texts: list[str | None]) -> list[int]:
    """The places of texts that don't share one of their two smallest shingle
    hashes with a text before: what copies repeat is no sign of toxicity."""
    seen, out = set(), []
    for i, text in enumerate(texts):
        least = np.unique(shingle_numbers(word_numbers(split_words(text)), 5))[:2].tolist()
        if seen.isdisjoint(least):
            out.append(i)
        seen.update(least)
    return out


def toxicity_model(texts: list[str | None], labels: list[int], toxic_share: float | None = None) -> ToxicityModel:
    """A model from labelled texts.  ``toxic_share`` is the share of label 1 where
    the model will be used, if the sample's differs.

    Where the sample has too little of either label, or nothing that tells
    them apart, every text's score is that share; without any labels it is 0."""
    y = np.array(labels, float)
    alone = _without_copies(texts)
    texts, y_all, y = [texts[i] for i in alone], y, y[alone]
    share = toxic_share if toxic_share is not None else float(y_all.mean()) if len(y_all) else 0.0
    sets = [set(windows(t)) for t in texts]
    toxic, ordinary = ([s for s, one in zip(sets, y) if one == label] for label in (1, 0))
    stems = _telling_stems(toxic, ordinary) if toxic and ordinary else Counter()
    constant = ToxicityModel(b"", b"", {}, np.array([share]))
    if not stems:
        return constant
    plain = Counter(w for words in ordinary for w in words)
    try:
        dictionaries = [_trained(said) for said in (stems, plain)]
    except zstandard.ZstdError:  # too few words
        return constant
    model = ToxicityModel(*dictionaries, {}, np.zeros(4))

    lengths = {w: model.lengths(w) for w in set().union(*sets)}
    seen = [Counter(cell for s, one in zip(sets, y) if one == label for cell in {lengths[w] for w in s}) for label in (0, 1)]
    prior = [len(ordinary) / len(y) * 5, len(toxic) / len(y) * 5]
    for cell in seen[1]:
        speaks = np.log((seen[1][cell] + prior[1]) / (len(toxic) + 2 * prior[1]) * (len(ordinary) + 2 * prior[0]) / (seen[0][cell] + prior[0]))
        if speaks > 0.7:
            model.evidence[cell] = float(speaks)
    importance = np.where(y == 1, share / max(y.mean(), 1e-9), (1 - share) / max(1 - y.mean(), 1e-9))
    model.weights = _fitted(np.stack([model.measures(t) for t in texts]), y, importance)
    return model


def fit_toxicity(labelled: DataFrame, *, text: str = "text", label: str = "label", toxic_share: float | None = None,
                 examples: int = EXAMPLES) -> ToxicityModel:
    """A model from at most ``examples`` labelled texts of either label, picked by
    a hash of the text, so that the same table always gives the same model.

    Rows with a label other than 0 and 1 are left out, texts over 100,000
    characters too.  ``toxic_share`` is as in ``toxicity_model``; by default it is
    the table's."""
    known = labelled.where(F.col(label).isin(0, 1)).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    if toxic_share is None:
        toxic_share = known.agg(F.avg("label")).first()[0]
    short = known.where(F.coalesce(F.length("text"), F.lit(0)) <= LONGEST_EXAMPLE)
    rows = [r for one in (0, 1) for r in short.where(F.col("label") == one).orderBy(F.xxhash64("text"), "text").limit(examples).collect()]
    return toxicity_model([r["text"] for r in rows], [r["label"] for r in rows], toxic_share)


def with_toxicity(documents: DataFrame, model: ToxicityModel, *, text: str = "text", score: str = "score") -> DataFrame:
    """``documents`` with the toxicity score of each whole text, from 0 to 1.

    Null counts as empty.  All rows and other columns stay; a column named
    ``score`` is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(
        {"toxic": model.toxic, "ordinary": model.ordinary, "evidence": model.evidence, "weights": model.weights})

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = ToxicityModel(**shared.value)
        for batch in batches:
            yield pd.Series([own.score(t) for t in batch], dtype=float)

    return documents.withColumn(score, scored(text))
