"""Exact nearest vectors by integer inner product, with Fagin's threshold algorithm.

Vectors lie in parts of bounded size.  A part keeps one list per dimension, sorted by
value.  A query reads all its lists from their best end, deeper and deeper, and scores
each vector that it meets in full.  The next values of the lists bound the score of what
it hasn't met; when that bound is below the k-th best score, no other vector can count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raintrace.llm.common import stored

ROWS_TOGETHER = 8192  # vectors, or queries, of a part
FIRST_DEPTH = 32


def best(query: np.ndarray, vectors: np.ndarray, lists: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the k best ``vectors``, ties to the smaller row.

    ``lists`` holds, for each column, the rows in ascending order of their value.
    """
    n = len(vectors)
    low, high = np.flatnonzero(query < 0), np.flatnonzero(query > 0)
    if not len(low) + len(high):
        return np.arange(min(k, n)), np.zeros(min(k, n), vectors.dtype)
    met = np.zeros(n, bool)
    rows, scores = np.empty(0, np.int64), np.empty(0, vectors.dtype)
    depth, step = 0, FIRST_DEPTH
    while True:
        end = min(n, depth + step)
        near = np.zeros(n, bool)
        near[lists[depth:end, low]] = True
        near[lists[n - end:n - depth, high]] = True
        fresh = np.flatnonzero(near & ~met)
        met |= near
        rows, scores = np.append(rows, fresh), np.append(scores, vectors[fresh] @ query)
        if len(rows) > k:
            kept = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[kept], scores[kept]
        if end == n or met.all():
            break
        bound = query[low] @ vectors[lists[end, low], low] + query[high] @ vectors[lists[n - 1 - end, high], high]
        if len(rows) >= k and bound < scores.min():
            break
        depth, step = end, 2 * step
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(r, np.int64) for r in rows])


def search(vectors: DataFrame, query_ids: str, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best scores of each query, itself left out.

    Each component x counts as floor(scale * x); the score is the inner product, which must
    fit into 64 bits.  ``query_ids`` is a condition on ``vec_id``.  Ties go to the smaller id.
    Vectors that are null, hold a null or non-finite component, or differ in length from
    most take no part, nor do rows without an id; repeated rows count once.
    """
    usable = vectors.where("vec_id is not null and embedding is not null").where(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    usable = stored(usable.select(F.col("vec_id").cast("long"), whole.alias("x")), "whole-vectors")
    length = usable.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("x") == (length["n"] if length else 0))
    # Equal vectors tie, so of each only the k + 1 smallest ids can ever be in a result.
    copies = Window.partitionBy("x").orderBy("vec_id")
    distinct = stored(usable.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1)
                      .groupBy("x").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")), "distinct-whole-vectors")
    queries = usable.where(query_ids)
    asked = stored(queries.groupBy("x").agg(F.min("vec_id").alias("query")), "asked-vectors")
    x_parts, q_parts = (max(1, -(-table.count() // ROWS_TOGETHER)) for table in (distinct, asked))
    # Each part of the vectors meets each part of the queries once.
    part = lambda parts: F.pmod(F.xxhash64("x"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = distinct.select("x", "ids", part(x_parts).alias("x_part"), every(q_parts).alias("q_part"))
    right = asked.select("x", "query", part(q_parts).alias("q_part"), every(x_parts).alias("x_part"))

    def compare(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(queries):
            candidates = candidates.iloc[np.argsort([ids[0] for ids in candidates["ids"]])]
            x, q, ids = _matrix(candidates["x"]), _matrix(queries["x"]), candidates["ids"].to_numpy()
            if x.shape[1] * float(np.abs(x).max(initial=0)) * float(np.abs(q).max(initial=0)) < 2 ** 53:
                x, q = x.astype(float), q.astype(float)  # still exact, and faster
            lists = np.argsort(x, 0, kind="stable")
            for name, own in zip(queries["query"], q):
                found += [(name, ids[row], int(score)) for row, score in zip(*best(own, x, lists, k + 1))]
        return pd.DataFrame(found, columns=["query", "ids", "score"])

    keys = ["x_part", "q_part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "query long, ids array<long>, score long")
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = (found.select("query", "score", F.explode("ids").alias("vec_id"))
             .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1))
    names = queries.join(asked, "x").select(F.col("vec_id").alias("query_id"), "query").distinct()
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (names.join(found, "query").where("vec_id <> query_id").withColumn("rank", F.row_number().over(final))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
