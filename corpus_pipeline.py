"""From raw documents to token ids for training, in five stages.

Every stage takes the session, the documents that its predecessor kept and the
input folder, and returns a DataFrame; all but the last return documents with
their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language, mixing, ngram_join, quality_ledger
from strata.llm.byte_bpe import ByteBpe, count_ids
from strata.llm.queries import rank_file
from strata.llm.storage import use_checkpoints, use_small_batches
from strata.llm.words import fresh
from strata.session import scratch_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail a rule of the quality policy."""
    return quality_ledger.accepted(docs, "v1")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and those in which no language prevails.

    The languages are learned from the documents' own labels; without at least
    two labelled languages there is nothing to tell apart, and all stay.
    """
    use_small_batches(spark)
    model = language.train(docs)
    if len(model.languages) < 2:
        return docs
    found = fresh("found", docs.columns)
    return docs.withColumn(found, language.identify(F.col("text"), model)).where(F.col(found)["score"] >= 0.5).drop(found)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates (five-word n-grams,
    at least 80% in common)."""
    return ngram_join.keep_one(docs, ngram_join.join_similar(docs, n=5, percent=80))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents so that each source comes near its share of the words;
    those of small sources may come twice."""
    return mixing.apply_mix(docs, mixing.mix(docs))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the texts, and tells whether the ids decode to the same text."""
    use_small_batches(spark)
    text = F.coalesce("text", F.lit(""))
    encoded = docs.select("doc_id", "source", text.alias("text"), ByteBpe(spark, rank_file()).round_trip(text).alias("r"))
    return encoded.select("doc_id", "source", count_ids(F.col("r.ids")).alias("n_tokens"), "r.ids",
                          (F.col("r.decoded") == F.col("text")).alias("decodes"))


STAGES = [
    ("quality rules", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``.  Each result is written to the shared
    folder and read again, so no stage repeats the work of another."""
    use_checkpoints(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
