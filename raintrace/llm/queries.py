"""The operators applied to the tables of a folder, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raintrace.llm import bpe, decontaminate, html_text, language, line_dedup, near_duplicates, nearest_vectors, quality, sharding, threshold_search, toxicity
from raintrace.llm.common import held_out, table


def rank_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, as count and digests of the ids and the decoded bytes."""
    return bpe.encode_digests(table(spark, base_dir, "documents"), rank_file())


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and edits."""
    return decontaminate.find_leaks(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents grouped over links of at least 80 % common two-word shingles."""
    return near_duplicates.group(table(spark, base_dir, "documents"), words=2, similarity_pct=80)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; a third of them is held out from learning."""
    documents = table(spark, base_dir, "documents")
    found = language.predict(documents, language.fit(documents))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has."""
    return line_dedup.without_repeats(table(spark, base_dir, "documents").select("doc_id", "text"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    return (sharding.assign(table(spark, base_dir, "documents"), shards=24)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic; a third of them is held out from learning."""
    documents = table(spark, base_dir, "documents")
    found = toxicity.score(documents, toxicity.fit(documents, table(spark, base_dir, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, base_dir, "pages")
    return html_text.extract(pages, html_text.fit(pages))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for each vector whose id is divisible by 20."""
    return nearest_vectors.search(table(spark, base_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is of good quality; a third of them is held out from learning."""
    documents = table(spark, base_dir, "documents")
    found = quality.with_quality(documents.select("doc_id", "text"), quality.fit(documents, table(spark, base_dir, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def best_integer_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 best integer inner products for each vector whose id is divisible by 50."""
    return threshold_search.search(table(spark, base_dir, "embeddings"), "vec_id % 50 = 0", k=5, scale=256)
