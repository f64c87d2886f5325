"""From raw documents to training data, in five stages.

Each stage takes (session, documents, folder of the tables) and returns documents; its
result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raintrace.llm import bpe, decontaminate, line_dedup, near_duplicates, quality
from raintrace.llm.common import stored, table
from raintrace.llm.queries import rank_file


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely of bad quality than of good."""
    model = quality.fit(docs, table(spark, sf_dir, "labels"))
    return quality.with_quality(docs, model, "_quality").where("_quality >= 0.5").drop("_quality")


def no_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents that had nothing else."""
    cut = line_dedup.without_repeats(docs).where((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return docs.withColumn("token_ids", bpe.encode_column(spark, rank_file(), F.col("text")))


STAGES = [
    ("quality", good_quality),
    ("line dedup", no_repeated_passages),
    ("near duplicates", one_of_near_duplicates),
    ("decontamination", no_benchmark_text),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
