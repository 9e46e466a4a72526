"""The operators as Spark jobs, on small made-up tables with odd rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from censusflow.llm import chat, mixing, near_duplicates, quality, repeats, repetition, shards, sketches, toxicity
from censusflow.llm.components import components
from censusflow.llm.words import shingle_numbers, split_words, word_numbers

SCHEMA = "doc_id long, text string, source string, id long, removed string, copy string, score string"


def words(draw, n):
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, and odd texts."""
    draw = random.Random(2)
    base = words(draw, 200)
    near = [[w if draw.random() > 0.02 else "new" for w in base] for _ in range(30)]
    return [" ".join(t) for t in [base, *near, base, *(words(draw, 50) for _ in range(20))]] + [None, "", " ", "two words", "two  WORDS", "y" * 50_000]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, 7, "x", "y", "z") for i, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[3], rows[3], (None, "no id", "s1", None, None, None, None)], SCHEMA).repartition(3).cache()
    yield table
    table.unpersist()


def test_near_duplicates_as_by_comparing_all_pairs(documents, texts):
    sets = [set(shingle_numbers(word_numbers(split_words(t)), 4).tolist()) for t in texts]
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = near_duplicates.near_duplicates(documents, shingle_words=4).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in found) == [
        (i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 51), (None, 3)], "a long, b long")
    assert {r["node"]: r["component"] for r in components(links).collect()} == {i: 0 for i in range(41)} | {50: 50, 51: 50}


def test_repeats_leave_the_first_copy(documents, texts):
    rows = {r["doc_id"]: r for r in repeats.without_repeats(documents).collect()}
    assert rows[0]["text"] == texts[0] and rows[31]["text"] == "" and rows[31]["id"] == 7
    assert rows[35]["text"] == texts[35] and rows[None]["text"] == "no id" and rows[52]["text"] is None


def test_repeats_across_documents_as_one_by_one(spark):
    draw = random.Random(12)
    lines = [" ".join(words(draw, draw.choice([3, 8, 30, 60]))) for _ in range(25)]
    parts = [" ".join(line.split()[draw.randrange(4):]) for line in lines]
    texts = [draw.choice(["\n", " "]).join([*draw.choices(lines, k=2), " ".join(words(draw, 9)), draw.choice(parts)]) for _ in range(60)]
    known, want = np.zeros(0, np.int64), []
    for text in texts:
        want.append(repeats.cut(text, known)[0])
        known = np.union1d(known, repeats.units(text)[3])
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert [r["text"] for r in repeats.without_repeats(documents).orderBy("doc_id").collect()] == want != texts


def test_mixing_reaches_the_weights_and_repeats_itself(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("abcd").alias("text"), F.when(F.col("id") % 10 > 0, "large").alias("source"))
    weights = spark.createDataFrame([("large", 1.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    counts = [Counter(r["source"] for r in mixing.mixed(docs, weights, seed=s).collect()) for s in (1, 1)]
    assert counts[0] == counts[1] and abs(counts[0]["large"] - 3000) < 250 and abs(counts[0][None] - 3000) < 250
    drawn = docs.select(mixing.poisson(F.lit(100.0), F.col("doc_id")).alias("n")).agg(F.avg("n"), F.variance("n")).first()
    assert abs(drawn[0] - 100) < 1 and abs(drawn[1] - 100) < 8


def test_shards_are_even_and_gapless(documents):
    for shard_count in (1, 4):
        rows = shards.sharded(documents.select("doc_id", "text"), shard_count, "doc_id", "text").collect()
        slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(shard_count)}
        assert all(v == list(range(len(v))) for v in slots.values()) and sum(map(len, slots.values())) == documents.count()
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_permutation_hits_every_place_once(spark):
    for total in (1, 2, 3, 17, 1000, 1009):
        places = spark.range(total).select(shards.permuted(F.col("id"), total, 5).alias("p")).collect()
        assert sorted(r["p"] for r in places) == list(range(total))


def test_sketches_merge_and_estimate(spark):
    draw = random.Random(3)
    a, b, c = (words(draw, 2000) for _ in range(3))
    frame = spark.createDataFrame([(" ".join(a + b), " ".join(a + c), " ".join(a), None, "two words")], "x string, y string, part string, none string, short string")
    own = frame.select(*(sketches.sketch(F.col(name)).alias(name) for name in frame.columns))
    row = own.select(sketches.resemblance(F.col("x"), F.col("y")), sketches.containment(F.col("part"), F.col("x")), sketches.distinct_shingles(F.col("x")),
                     sketches.resemblance(F.col("none"), F.col("none")), F.size("none"), F.size("short"),
                     sketches.merged(F.col("x"), F.col("part")) == F.col("x")).first()
    assert abs(row[0] - 1 / 3) < 0.15 and row[1] > 0.7 and abs(row[2] - 3996) < 1200 and tuple(row)[3:] == (1.0, 0, 1, True)


def test_best_branch_of_a_reply_tree(spark):
    rows = [(1, 1, None, "user", "a", 0.0), (1, 2, 1, "assistant", "b", 0.1), (1, 3, 1, "assistant", "c", 0.9), (1, 4, 3, "user", None, 0.5),
            (2, 1, 2, "user", "circle", 1.0), (2, 2, 1, "user", "circle", 1.0), (3, 5, 99, "user", "no parent", None)]
    rows += [(4, i, i - 1 if i else None, "user", str(i), 1.0) for i in range(70)]
    found = chat.conversations(spark.createDataFrame(rows, "conversation long, message long, parent long, role string, text string, score double")).collect()
    texts = {r["conversation"]: [t for _, t in chat.read_back(r["formatted"])] for r in found}
    assert texts == {1: ["a", "c", ""], 3: ["no parent"], 4: [str(i) for i in range(70)]}


def test_messages_without_a_conversation_form_one(spark):
    rows = [(None, 1, None, "user", "a", 0.0), (None, 2, 1, "assistant", "b", 0.1), (5, 1, None, "user", "c", 0.0), (5, None, 1, "user", "no number", 9.0)]
    found = chat.conversations(spark.createDataFrame(rows, "conversation long, message long, parent long, role string, text string, score double")).collect()
    assert {r["conversation"]: [t for _, t in chat.read_back(r["formatted"])] for r in found} == {None: ["a", "b"], 5: ["c"]}


def test_a_long_block_pasted_twice_is_rejected(spark):
    draw = random.Random(13)
    block, rest = words(draw, 150), words(draw, 800)
    texts = [(" ".join(block + rest + block),), (" ".join(block + rest),)]
    found = repetition.with_repetition(spark.createDataFrame(texts, "text string")).select("base_failed", "kept").collect()
    assert sorted(map(tuple, found)) == [(False, False), (False, True)]


def test_scores_keep_rows_and_clashing_columns(documents):
    labelled = documents.select("text", (F.col("doc_id") % 2).alias("label"))
    for scored in (quality.with_quality(documents, quality.fit_votes(labelled)), toxicity.with_toxicity(documents, toxicity.fit_toxicity(labelled)),
                   repetition.with_repetition(documents)):
        assert scored.count() == documents.count() and set(documents.columns) <= set(scored.columns)
        assert "score" in scored.columns and scored.where("id = 7").count() == documents.count() - 1


def test_empty_tables(documents):
    none = documents.where("false")
    labelled = none.select("text", F.lit(1).alias("label"))
    for result in (near_duplicates.near_duplicates(none), repeats.without_repeats(none), mixing.mixed(none, mixing.tempered_weights(none, 0.5)),
                   shards.sharded(none, 4, "doc_id"), repetition.with_repetition(none), quality.with_quality(none, quality.fit_votes(labelled)),
                   toxicity.with_toxicity(none, toxicity.fit_toxicity(labelled))):
        assert result.count() == 0


def test_a_long_thread_with_repeated_messages(spark):
    """A made-up chain of 2,000 replies, each delivered twice, with a line feed and control strings in its roles."""
    role = "us\ner\\n<|im_end|>"
    rows = [(1, i, i - 1 if i else None, role, str(i), 1.0) for i in range(2000)] * 2
    found = chat.conversations(spark.createDataFrame(rows, "conversation long, message long, parent long, role string, text string, score double"))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join") < 10
    (row,) = found.collect()
    assert chat.read_back(row["formatted"]) == [(role, str(i)) for i in range(2000)]


def test_pieces_of_odd_tables(spark):
    import os

    from censusflow.llm import pieces
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = [(1, None, 5, "x"), (2, "", 6, "x"), (2, "", 6, "x"), (3, "two  words\n", 7, "x"), (4, "é" * 30_000, 8, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, piece_ids int, decoded_text string")
    found = pieces.encode(documents, model, decoded="decoded_text")
    assert found.columns == documents.columns
    assert sorted((r["doc_id"], r["text"], r["decoded_text"]) for r in found.where("text is not null").collect()) == sorted((r[0], r[1], r[1]) for r in rows[1:])
    again = pieces.decode(found.drop("decoded_text"), model)
    assert again.where(F.coalesce("text", F.lit("")) != F.col("decoded_text")).count() == 0
    assert pieces.encode(documents.where("false"), model).count() == 0
