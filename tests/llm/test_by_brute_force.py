"""Sketches, Poisson copies and votes, against plain Python that computes each value one by one."""

import math
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from censusflow.llm import mixing, quality, sketches

TEXTS = [None, "", " \n", "one", "a b c d", "a b c d e", "a b c d e a b c d e", "é ü\tß  ñ ø å æ", "x " * 500]


def chained(*parts: bytes) -> int:
    """The hash of several values, each seeded with the one before; 42 comes first."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return seed


def hashes(text):
    words = (text or "").encode().split()
    return {chained(*words[i:i + 5]) >> 1 for i in range(max(1, len(words) - 4))} if words else set()


def test_sketches(spark):
    draw = random.Random(21)
    vocabulary = [f"w{i}" for i in range(60)]
    base = draw.choices(vocabulary, k=700)
    texts = TEXTS + [" ".join(base), " ".join(base[:350] + draw.choices(vocabulary, k=350)), " ".join(base[100:])]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("sketch", sketches.sketch(F.col("text")))
    assert {r["id"]: r["sketch"] for r in rows.collect()} == {i: sorted(hashes(t))[:128] for i, t in enumerate(texts)}
    last = rows.where(F.col("id") >= len(texts) - 4).select("id", "sketch")
    pairs = last.join(last.toDF("other", "sketch_b"), F.col("id") <= F.col("other"))
    for r in pairs.select("id", "other", sketches.resemblance(F.col("sketch"), F.col("sketch_b")).alias("likeness")).collect():
        a, b = hashes(texts[r["id"]]), hashes(texts[r["other"]])
        least = sorted(a | b)[:128]
        assert r["likeness"] == pytest.approx(sum(h in a and h in b for h in least) / len(least))


def test_poisson_copies(spark):
    """The number drawn is the first one whose cumulated probability exceeds the document's hash."""
    means = [0.01, 0.5, 1.0, 3.7, 20.0, 32.0]
    rows = spark.range(300).select("id", *(mixing.poisson(F.lit(m), F.col("id"), seed=9).alias(f"n{i}") for i, m in enumerate(means))).collect()
    for r in rows:
        u = (chained(*(v.to_bytes(size, "little") for v, size in ((r["id"], 8), (1, 4), (9, 4)))) >> 11) / 2**53
        for i, mean in enumerate(means):
            n, below = 0, math.exp(-mean)
            while u >= below:
                n += 1
                below += math.exp(n * math.log(mean) - mean - math.lgamma(n + 1))
            assert r[f"n{i}"] == n


def test_no_copies_without_a_mean(spark):
    means = spark.createDataFrame([(None,), (0.0,), (-1.0,)], "mean double")
    assert [r[0] for r in means.select(mixing.poisson(F.col("mean"), F.lit(1))).collect()] == [0, 0, 0]


def test_votes_of_the_nearest():
    draw = random.Random(22)
    kinds = [[f"{kind}{i}" for i in range(40)] for kind in "pqr"]
    texts = [" ".join(draw.choices(kinds[i % 3] + kinds[2], k=30)) for i in range(150)]
    labels = np.array([i % 3 == 0 for i in range(150)], int)
    model = quality.vote_model(np.stack([quality.features(t) for t in texts]), labels, directions=12)
    asked = [" ".join(draw.choices(kinds[i % 3] + kinds[1], k=20)) for i in range(40)]
    for text, score in zip(asked, model.score(asked)):
        place = [sum(float(c) * float(p) for c, p in zip(quality.features(text), column) if c) for column in model.projection.T]
        length = math.sqrt(sum(x * x for x in place))
        cosines = [sum(x * float(y) for x, y in zip(place, vector)) / length for vector in model.vectors]
        best = sorted(range(150), key=lambda i: -cosines[i])[:model.neighbours]
        weights = [max(cosines[i], 0) ** model.sharpness for i in best]
        assert score == pytest.approx(sum(w * labels[i] for w, i in zip(weights, best)) / sum(weights), abs=1e-3)
    assert model.score(["", None]) == pytest.approx([labels.mean()] * 2)
