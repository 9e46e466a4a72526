"""Resampling, the prefix trie and fingerprint groups against plain versions of what they compute."""

import hashlib
import random
import re
import zlib
from collections import Counter
from math import floor, log

import numpy as np
import pytest
import xxhash

from censusflow.llm.fingerprint_groups import GrayIndex, fingerprint_groups, linked
from censusflow.llm.prefix_trie import prefix_trie
from censusflow.llm.resampling import importance_ranks, resampled

LETTERS = "abé9"


def made_up(draw, n):
    return "".join(draw.choice(LETTERS) if draw.random() < 0.7 else draw.choice(" .\n\tQ") for _ in range(n))


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_as_counted_one_by_one(spark, longest, monkeypatch):
    draw = random.Random(longest)
    texts = [made_up(draw, draw.choice([0, 30, 300, 900])) for _ in range(120)] + [None, "", "...", "É" * 5000]
    target = [made_up(draw, 200) for _ in range(5)] + [None]

    def features(text):
        words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), Counter(zlib.crc32(" ".join(words[i:i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(words) - n + 1))

    own = [features(t) for t in texts]
    s, t = (sum((f for _, f in some), Counter()) for some in (own, map(features, target)))
    gain = {b: floor(1000 * log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)}
    rows = []
    for i, (n, found) in enumerate(own):
        weight = sum(gain[b] * k for b, k in found.items())
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n, found.total(), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2**32)))))
    long_enough = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(long_enough[:25 * len(long_enough) // 100])}

    documents = spark.createDataFrame([(i, x, "clash") for i, x in enumerate(texts)], "doc_id long, text string, rank string").repartition(3)
    wanted = spark.createDataFrame([(x,) for x in target], "text string")
    options = {"longest": longest, "buckets": 50, "percent": 25, "seed": 7}
    found = importance_ranks(documents, wanted, **options).collect()
    assert sorted(map(tuple, found)) == [(*r, rank.get(r[0])) for r in rows]
    drawn = resampled(documents, wanted, **options)
    assert drawn.columns == documents.columns and {r["doc_id"] for r in drawn.collect()} == rank.keys()


def test_pieces_of_a_long_text_make_the_same_features(monkeypatch):
    from censusflow.llm import resampling

    text = made_up(random.Random(5), 3000).lower()
    whole = resampling.feature_buckets(text, 3, resampling._BucketOf(1000))
    monkeypatch.setattr(resampling, "_PIECE", 7)
    pieces = resampling.feature_buckets(text, 3, resampling._BucketOf(1000))
    assert pieces[0] == whole[0] and sorted(pieces[1]) == sorted(whole[1])


def brute_trie(conversations):
    nodes = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    children = Counter(path[:-1] for path in nodes if path)
    out = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        ends = sorted(c for c in members if len(conversations[c]) == len(path))
        out.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), children[path], sum(not children[p] for p in below),
                    sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [1024, 3])
def test_trie_as_built_in_memory(spark, monkeypatch, block):
    from censusflow.llm import prefix_trie as module

    monkeypatch.setattr(module, "BLOCK_CONVERSATIONS", block)
    draw = random.Random(8)
    conversations = {c: [(draw.choice(["user", ""]), draw.choice(["", "é", "long text"])) for _ in range(draw.choice([0, 1, 2, 3, 6]))] for c in draw.sample(range(-5, 2000), 150)}
    conversations[3000] = [("user", "again")] * 300
    rows = [(c, i, role or None, text or None, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, None) for c, turns in conversations.items() if not turns] + [(None, 1, "user", "no conversation", None)]
    turns = spark.createDataFrame(rows, "conv_id long, position int, role string, text string, path string").repartition(4)
    found = prefix_trie(turns).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256")
    assert sorted(map(tuple, found.collect()), key=str) == brute_trie(conversations)
    assert prefix_trie(turns.where("false")).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def close_prints(draw, n):
    """Random fingerprints, each followed by some that drift away from it bit by bit."""
    out = []
    while len(out) < n:
        one = draw.getrandbits(64)
        for _ in range(draw.choice([1, 1, 30])):
            out.append(one)
            for _ in range(draw.choice([1, 2, 3])):
                one ^= 1 << draw.randrange(64)
    return list(dict.fromkeys(out))


def test_gray_index_finds_what_comparing_all_finds():
    prints = np.array(close_prints(random.Random(4), 700), np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    assert set(zip(*(x.tolist() for x in GrayIndex(prints).near(prints, 2)))) == set(zip(*(x.tolist() for x in np.nonzero(near))))
    assert linked(prints, 2).tolist() == plain_groups(prints.tolist(), 2)


@pytest.mark.parametrize("cell", [4096, 24])
def test_fingerprint_groups_as_by_comparing_all_pairs(spark, cell):
    draw = random.Random(9)
    base = [made_up(draw, 8) for _ in range(400)]
    texts = [" ".join(base), None, "", " \t", "One", "one", "two words"]
    texts += [" ".join(w if draw.random() > 0.004 else "new" for w in base) for _ in range(60)] + [made_up(draw, draw.choice([40, 400])) for _ in range(60)]
    prints = [plain_fingerprint(t) for t in texts]
    documents = spark.createDataFrame([*((i, t, "clash") for i, t in enumerate(texts)), (None, "no id", None)], "doc_id long, text string, id string").repartition(3)
    found = fingerprint_groups(documents, cell=cell)
    assert sorted((r[0], r[1] % 2**64, r[2]) for r in found.collect()) == [(i, p, g) for i, (p, g) in enumerate(zip(prints, plain_groups(prints, 2)))]
    assert fingerprint_groups(documents.where("false")).count() == 0
