"""The text operators applied to the tables of a lake folder.

Each function takes ``(spark, sf_dir)`` and covers its whole table.  Folders
hold ``documents`` (doc_id, text, lang, source, n_chars) and ``labels`` (doc_id,
quality, toxic) as Parquet, ``benchmark`` (item_id, text) too.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import fingerprint_groups, mixing, near_duplicates, pieces, quality, repeats, repetition, resampling, shards, toxicity

PREDICTED_FROM = 0.3  # scores from here on predict label 1
MIX_POWER = 0.7  # sources count by their size to this power
SHARDS = 16


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def piece_model() -> bytes:
    """The 32,000-piece BPE model in the folder that TOKENIZER_DIR names."""
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and digest of the text decoded from them."""
    encoded = pieces.encode(table(spark, sf_dir, "documents").select("doc_id", "text"), piece_model(), decoded="decoded_text")
    return encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("piece_ids", ","), 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents without passages that came before, and the spans cut from each."""
    return repeats.without_repeats(table(spark, sf_dir, "documents"))


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _examples(spark: SparkSession, sf_dir: str, labels: DataFrame, count: int) -> DataFrame:
    """Text and label of at most ``count`` labelled documents, picked by a hash of their ids."""
    picked = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(count)
    return table(spark, sf_dir, "documents").select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")


def _predicted(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's quality score.  A fifth of the ids is held out from learning."""
    known = table(spark, sf_dir, "labels").where((_fold(5) != 0) & F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_votes(_examples(spark, sf_dir, known, quality.EXAMPLES))
    return _predicted(quality.with_quality(table(spark, sf_dir, "documents").select("doc_id", "text"), model), _fold(5) == 0)


def learnt_toxicity(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """A toxicity model from the labels of three quarters of the ids."""
    known = table(spark, sf_dir, "labels").where((_fold(4) != 2) & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").alias("label"))
    share = known.agg(F.avg("label")).first()[0]
    examples = [_examples(spark, sf_dir, known.where(F.col("label") == one), toxicity.EXAMPLES) for one in (0, 1)]
    return toxicity.fit_toxicity(examples[0].unionByName(examples[1]), toxic_share=share)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's toxicity score.  A quarter of the ids is held out from learning."""
    documents = table(spark, sf_dir, "documents").select("doc_id", "text")
    return _predicted(toxicity.with_toxicity(documents, learnt_toxicity(spark, sf_dir)), _fold(4) == 2)


def shard_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of each document in a reproducible random order, for shards of equal row counts."""
    documents = table(spark, sf_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return shards.sharded(documents, SHARDS, "doc_id", "text_crc32", "size").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repetition_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document repeats, and whether it is kept."""
    return repetition.with_repetition(table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near duplicates by shingles of four words."""
    return near_duplicates.near_duplicates(table(spark, sf_dir, "documents"), shingle_words=4)


def tempered_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents mixed so that small sources weigh more than by their size."""
    documents = table(spark, sf_dir, "documents")
    return mixing.mixed(documents, mixing.tempered_weights(documents, MIX_POWER))


def benchmark_like_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much each document resembles the benchmark texts by its words, and the tenth drawn by that."""
    ranks = resampling.importance_ranks(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")


def close_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint in hex digits, and its group of fingerprints two bits apart."""
    groups = fingerprint_groups.fingerprint_groups(table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
