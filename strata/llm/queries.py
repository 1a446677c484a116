"""The operators with production settings, over the tables of one folder.

Every function takes a session and a folder that holds ``documents.parquet``
(doc_id, text, lang, source) or ``pages.parquet`` (page_id, url, html), reads
the whole table and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language, main_text, mixing, nearest, ngram_join, quality_ledger, sharding, token_counts, url_rules
from strata.llm.byte_bpe import ByteBpe, count_ids
from strata.llm.storage import use_small_batches

# Sites that are always allowed or blocked, with all their subdomains.
LISTED_SITES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
                ("block", "net/es/"), ("block", "net/fr/")]
SHARDS = [f"shard-{i:03d}" for i in range(256)]
RANK_FILE = "byte_bpe_50k.tiktoken"


def rank_file(tokenizers: str | None = None) -> str:
    """The rank file in a folder of tokenizers, by default ``TOKENIZER_DIR``."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    use_small_batches(spark)
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.select("page_id", "url", main_text.main_text(F.col("html")).alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their 4-word n-grams."""
    return ngram_join.join_similar(spark.read.parquet(f"{folder}/documents.parquet"), n=4, percent=85)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix weighted by source takes from each document."""
    mixed = mixing.mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, and whether the quality policy keeps it."""
    ledger = quality_ledger.build_ledger(spark.read.parquet(f"{folder}/documents.parquet"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_ledger.passes("base")).alias("base_failed"), quality_ledger.passes("v1").alias("kept"), "failures")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    use_small_batches(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", token_counts.count_tokens(spark, F.col("text"), rank_file()).alias("n")) \
        .select("doc_id", "n.n_words", "n.n_tokens")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the listed site that decided."""
    rules = [url_rules.site_rule(verdict, site) for verdict, site in LISTED_SITES] + url_rules.UNWANTED_HOSTS
    return url_rules.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of all documents that language models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    use_small_batches(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = language.train(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language.identify(F.col("text"), model).alias("p")) \
        .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard that holds each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id")
    return sharding.place(docs, SHARDS)


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    use_small_batches(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", ByteBpe(spark, rank_file()).round_trip(F.col("text")).alias("r")).select(
        "doc_id", count_ids(F.col("r.ids")).alias("n_tokens"), F.sha2("r.ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("r.decoded", "UTF-8"), 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest.nearest(vectors, vectors.where("id % 20 = 0"), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
