"""From raw documents to token ids, in five stages.

Each stage gets what the one before kept.  ``run`` writes every stage's result
as Parquet to the session's shared checkpoint folder and reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censusflow.llm import mixing, pieces, queries
from censusflow.llm.near_duplicates import near_duplicates
from censusflow.llm.repeats import without_repeats
from censusflow.llm.toxicity import with_toxicity
from censusflow.session import staging_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose toxicity score predicts no label, learnt from ``labels``."""
    scored = with_toxicity(docs.withColumn("scored", F.struct("*")), queries.learnt_toxicity(spark, sf_dir))
    return scored.where(F.col("score") < queries.PREDICTED_FROM).select("scored.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has; ``n_chars`` follows the text."""
    return without_repeats(docs.drop("n_chars")).select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents repeated so that small sources weigh more than by their size, in random order."""
    return mixing.mixed(docs, mixing.tempered_weights(docs, queries.MIX_POWER)).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its text again."""
    encoded = pieces.encode(docs, queries.piece_model(), decoded="decoded_text")
    same = F.col("decoded_text") == F.coalesce(F.translate("text", "▁", " "), F.lit(""))
    return encoded.select("doc_id", "source", "piece_ids", F.size("piece_ids").alias("n_tokens"), same.alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("mixing", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over the documents of a lake folder."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = staging_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
