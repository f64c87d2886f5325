"""Helpers shared by the operators: written intermediate tables and labelled samples."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import raintrace
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from raintrace.session import free_shuffles, run_folder


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` in the folder ``base_dir``.

    Workers of a local session are told where this package lies; on a cluster it is
    installed or submitted with ``--py-files``.
    """
    if spark.sparkContext.master.startswith("local["):
        spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(raintrace.__file__).parents[1]))
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the cluster's shared work folder and read it back.

    This cuts lineage: after the loss of an executor, later steps start from the
    written table.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand at most ``rows`` rows at once to Python workers in the jobs run within."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def held_out(doc_id: Column) -> Column:
    """True for the third of documents that no model learns from (null id: false)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def hash_share(key: Column, seed: int = 7) -> Column:
    """A number in [0, 1) that depends on ``key`` only."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` learnable documents with a known label, as (text, label).

    Rows are chosen by a hash of their id at one rate for both labels, so the
    sample keeps the labels' proportions.  It is small by construction, so it is
    broadcast to the scan of the texts.
    """
    known = labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    rate = min(1.0, size / max(1, known.count()))
    chosen = known.where(hash_share(F.col("doc_id")) < rate).groupBy("doc_id").agg(F.max("label").alias("label"))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
