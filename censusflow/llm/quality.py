"""A quality score for documents by a vote of their nearest labelled neighbours.

A text becomes a vector of its three-character runs, weighted by how rare they
are and reduced by a singular value decomposition to a few latent directions.
The vectors of the labelled sample go to every task; each document's cosine
products with all of them are computed exactly, in blocks, and its nearest
neighbours vote with weights that grow with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 4096
DIRECTIONS = 64
EXAMPLES = 4000  # labelled texts a model is made from at most; its vectors then take about 1 MB
_BLOCK = 512


def features(text: str | None) -> np.ndarray:
    """Counts of a whole text's runs of three bytes, hashed to ``FEATURES`` places, as log(1 + count)."""
    raw = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return np.zeros(FEATURES, np.float32)
    runs = (raw[:-2] | raw[1:-1] << np.uint32(8) | raw[2:] << np.uint32(16)) * np.uint32(2654435761)
    return np.log1p(np.bincount(runs >> np.uint32(20), minlength=FEATURES)).astype(np.float32)


@dataclass
class VoteModel:
    projection: np.ndarray  # FEATURES x directions
    vectors: np.ndarray  # examples x directions, of length 1
    labels: np.ndarray
    neighbours: int = 25
    sharpness: float = 8.0

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Latent vectors of length 1; 0 for a text without features."""
        found = counts @ self.projection
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """From 0 to 1, higher if label 1 is likelier.  Texts without features get the share of label 1."""
        prior, out = self.labels.mean() if len(self.labels) else 0.5, []
        for at in range(0, len(texts), _BLOCK):
            block = self.place(np.stack([features(t) for t in texts[at:at + _BLOCK]]))
            if not len(self.labels):
                out.append(np.full(len(block), prior))
                continue
            near = block @ self.vectors.T
            k = min(self.neighbours, len(self.labels))
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weights = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(np.float64) ** self.sharpness + 1e-9
            votes = (weights * self.labels[best]).sum(axis=1) / weights.sum(axis=1)
            out.append(np.where(np.abs(block).sum(axis=1) > 0, votes, prior))
        return np.clip(np.concatenate(out), 0, 1) if out else np.zeros(0)


def vote_model(counts: np.ndarray, labels: np.ndarray, directions: int = DIRECTIONS) -> VoteModel:
    """A model from the features and 0/1 labels of a sample, which may be empty."""
    if not len(labels):
        return VoteModel(np.zeros((FEATURES, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = counts * rarity
    weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)
    # The first right singular vectors, by subspace iteration.
    basis = np.random.default_rng(5).standard_normal((FEATURES, directions)).astype(np.float32)
    for _ in range(8):
        basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
    model = VoteModel((rarity[:, None] * basis).astype(np.float32), np.zeros((0, 1)), np.asarray(labels, float))
    model.vectors = model.place(counts).astype(np.float32)
    return model


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [features(t).tobytes() for t in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), batch.column(1)], ["counts", "label"])


def fit_votes(labelled: DataFrame, *, text: str = "text", label: str = "label", examples: int = EXAMPLES) -> VoteModel:
    """A model from at most ``examples`` labelled texts, picked by a hash of text
    and label, so that the same table always gives the same model.

    Rows with a null label are left out.  Without any label every score is 0.5."""
    picked = (labelled.where(F.col(label).isNotNull()).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("text", "label"), "label").limit(examples))
    rows = picked.mapInArrow(_counted, "counts binary, label int").toArrow()
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return vote_model(counts, np.array(rows["label"].to_pylist(), int))


def with_quality(documents: DataFrame, model: VoteModel, *, text: str = "text", score: str = "score") -> DataFrame:
    """``documents`` with the score of each whole text, from 0 to 1.

    Null counts as empty.  All rows and other columns stay; a column named
    ``score`` is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = VoteModel(**shared.value)
        for batch in batches:
            yield pd.Series(own.score(batch.tolist()))

    return documents.withColumn(score, scored(text))
