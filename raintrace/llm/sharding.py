"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many places on the ring; a text belongs to the next place clockwise.
A shard takes no more than its share of rows; what it can't take goes on clockwise to
the next shard with room.  Only the counts per arc between two places leave the
cluster, so the plan for any number of rows is of the same small size.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raintrace.llm.common import hash_share, stored

RING = 1 << 32
ROWS_TOGETHER = 50_000  # rows of an arc, or copies of a text, that one task numbers


def ring_places(shards: int, virtual_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Places on the ring in order, and the shard that owns each."""
    places = sorted((crc32(f"shard {s} node {v}".encode()), s) for s in range(shards) for v in range(virtual_nodes))
    return np.array([p for p, _ in places], np.int64), np.array([s for _, s in places])


def fill(counts: np.ndarray, owners: np.ndarray, shards: int) -> list[tuple[int, int, int, int, int]]:
    """(arc, first rank, end rank, shard, first slot) so that shards differ by one row at most.

    First each arc's own shard takes what it has room for, then the rest goes on clockwise.
    """
    total = int(counts.sum())
    room = np.array([total // shards + (s < total % shards) for s in range(shards)])
    taken = np.zeros(shards, np.int64)
    out, rest = [], []

    def take(arc: int, begin: int, end: int, shard: int) -> int:
        n = int(min(end - begin, room[shard] - taken[shard]))
        if n:
            out.append((arc, begin, begin + n, int(shard), int(taken[shard])))
            taken[shard] += n
        return begin + n

    for arc in np.flatnonzero(counts):
        begin = take(int(arc), 0, int(counts[arc]), owners[arc])
        if begin < counts[arc]:
            rest.append((int(arc), begin))
    for arc, begin in rest:
        step = arc
        while begin < counts[arc]:
            step = (step + 1) % len(owners)
            begin = take(arc, begin, int(counts[arc]), owners[step])
    return out


def assign(documents: DataFrame, shards: int = 24, virtual_nodes: int = 64) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): shards differ by one row at most.

    ``size`` is the text's bytes plus 8; slots number a shard's rows from 0 without a
    gap.  Rows with equal texts share a place on the ring, so they stay together unless
    their shard is full.  A null text counts as empty; its checksum is 0.
    """
    places, owners = ring_places(shards, virtual_nodes)

    @F.pandas_udf("int")
    def arc(position: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(places, position.to_numpy()) % len(places))

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents.select("doc_id", (F.length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                            F.pmod(F.xxhash64(text), F.lit(RING)).alias("position"))
    rows = stored(rows.withColumn("arc", arc(F.col("position"))), "shard-rows")
    found = {r["arc"]: r["count"] for r in rows.groupBy("arc").count().collect()}
    counts = np.array([found.get(a, 0) for a in range(len(places))], np.int64)
    spark = documents.sparkSession
    plan = spark.createDataFrame(fill(counts, owners, shards) or [(-1, 0, 0, 0, 0)], "arc int, begin long, end long, shard int, slot_from long")
    # Rows are ranked by position, and copies of a text by a hash of their id.  Both orders are
    # cut evenly into parts of a bounded size, which don't change anyone's rank.
    parts = max(1, -(-int(counts.sum()) // ROWS_TOGETHER))
    rows = rows.withColumn("share", hash_share(F.col("doc_id"))).withColumn("sub", F.floor(F.col("share") * parts))
    texts = rows.groupBy("arc", "position", "sub").count().withColumn("piece", F.floor(F.col("position") * parts / RING))
    before = lambda *part: Window.partitionBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    pieces = (texts.groupBy("arc", "piece").agg(F.sum("count").alias("rows"))
              .select("arc", "piece", F.coalesce(F.sum("rows").over(before("arc").orderBy("piece")), F.lit(0)).alias("piece_from")))
    texts = (texts.withColumn("text_from", F.coalesce(F.sum("count").over(before("arc", "piece").orderBy("position", "sub")), F.lit(0)))
             .join(pieces, ["arc", "piece"]).select("arc", "position", "sub", (F.col("piece_from") + F.col("text_from")).alias("rank_from")))
    copies = Window.partitionBy("arc", "position", "sub").orderBy("share", "doc_id", "text_crc32", "size")
    ranked = (rows.withColumn("copy", F.row_number().over(copies) - 1).join(texts, ["arc", "position", "sub"])
              .withColumn("rank", F.col("rank_from") + F.col("copy")))
    return (ranked.join(F.broadcast(plan), "arc").where("rank >= begin and rank < end")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("slot_from") + F.col("rank") - F.col("begin")).alias("slot")))
