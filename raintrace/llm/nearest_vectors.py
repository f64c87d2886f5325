"""Approximate nearest neighbours by inner product, with an adaptive dimension scan.

Vectors are assigned to lists around centres.  A query visits the lists nearest to it.
Within a list, rotated vectors are read in blocks of columns.  After each block a test
on the partial product drops the candidates that can hardly still be among the
nearest; what remains is scored exactly on the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raintrace.llm.common import hash_share, stored

COLUMNS = 16  # per block of the scan
CERTAINTY = 4.0  # standard deviations a candidate must lie too far away by
ROWS_TOGETHER = 4096  # candidates, or queries, of a list in one task


@dataclass
class Lists:
    """Centres, a rotation, and a bounded sample of the vectors to set first limits."""

    centres: np.ndarray
    longest: float
    rotation: np.ndarray
    sample: np.ndarray
    names: np.ndarray  # of the sample's vectors
    visits: int

    def lifted(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        """One more column makes the nearest vector that of the largest inner product."""
        more = np.zeros(len(x)) if query else np.sqrt(np.maximum(self.longest ** 2 - (x ** 2).sum(1), 0))
        return np.column_stack([x, more])

    def distances(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        x = self.lifted(x, query)
        return (self.centres ** 2).sum(1) - 2 * x @ self.centres.T

    def nearest_in_sample(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Positions of the k nearest in the sample; the last one's score is a first limit."""
        k = min(k, len(self.sample))
        return np.concatenate([np.argpartition(-(queries[i:i + 256] @ self.sample.T), k - 1, 1)[:, :k] for i in range(0, len(queries), 256)])


def fit(vectors: DataFrame, rows: int, k: int, sample_size: int = 8192, recall: float = 0.98, seed: int = 17) -> Lists:
    """Learn from about ``sample_size`` vectors; ``rows``: how many there are.

    The number of lists to visit is the least at which queries from the sample find
    ``recall`` of their k nearest in it.
    """
    found = vectors.where(hash_share(F.col("vec_id"), seed) < min(1.0, sample_size / max(rows, 1))).select("vector", "embedding").toPandas()
    sample = np.array([np.asarray(v, float) for v in found["embedding"]]).reshape(len(found), -1)
    order = np.argsort(found["vector"].to_numpy(), kind="stable")
    sample, names = sample[order], found["vector"].to_numpy()[order]
    longest = float(vectors.agg(F.max(F.expr("aggregate(embedding, 0d, (s, x) -> s + double(x) * double(x))"))).first()[0] or 0) ** 0.5
    rng = np.random.default_rng(seed)
    width = sample.shape[1]
    rotation = np.linalg.qr(rng.normal(size=(width, width)))[0] if width else np.eye(0)
    lists = Lists(np.zeros((1, width + 1)), longest, rotation, sample, names, 1)
    n = int(np.clip(2 * rows ** 0.5, 1, min(1024, max(1, len(sample) // 8))))
    if n > 1:
        x = lists.lifted(sample)
        lists.centres = x[rng.choice(len(x), n, replace=False)]
        for _ in range(12):
            near = lists.distances(sample).argmin(1)
            sums = np.zeros_like(lists.centres)
            np.add.at(sums, near, x)
            count = np.bincount(near, minlength=n)
            lists.centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], lists.centres)
        asked = sample[rng.choice(len(sample), min(400, len(sample)), replace=False)]
        best = np.argpartition(-(asked @ sample.T), min(k, len(sample) - 1), 1)[:, :k]
        order = lists.distances(asked, query=True).argsort(1).argsort(1)  # when a query would visit each list
        turn = np.sort(np.take_along_axis(order, lists.distances(sample).argmin(1)[best], 1).ravel())
        lists.visits = int(turn[min(len(turn) - 1, int(recall * len(turn)))]) + 1
    return lists


def scan(queries: np.ndarray, limits: np.ndarray, candidates: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, candidate) that pass every partial test."""
    q, x = queries @ rotation, candidates @ rotation
    width = q.shape[1]
    head_q, head_x = np.cumsum(q ** 2, 1), np.cumsum(x ** 2, 1)
    rows, columns = np.divmod(np.arange(len(q) * len(x)), len(x)) if len(q) * len(x) else (np.empty(0, int),) * 2
    partial = np.zeros(len(rows))
    for start in range(0, width, COLUMNS):
        end = min(start + COLUMNS, width)
        if len(rows) * 8 > len(q) * len(x):  # one product of matrices is faster than many of rows
            partial = partial + (q[:, start:end] @ x[:, start:end].T)[rows, columns]
        else:
            partial = partial + np.einsum("ij,ij->i", q[rows, start:end], x[columns, start:end])
        if end < width:
            # The largest inner product allows this squared distance at most.  After a random
            # rotation the first columns' share of it has this mean and deviation for any pair.
            share = end / width
            share += CERTAINTY * np.sqrt(2 * share * (1 - share) / (width + 2))
            farthest = head_q[rows, -1] + head_x[columns, -1] - 2 * limits[rows]
            keep = head_q[rows, end - 1] + head_x[columns, end - 1] - 2 * partial <= share * farthest + 1e-9 * (1 + np.abs(farthest))
        else:
            keep = partial + 1e-9 * (1 + np.abs(partial)) >= limits[rows]
        rows, columns, partial = rows[keep], columns[keep], partial[keep]
    return rows, columns


def search(vectors: DataFrame, query_ids: str, k: int = 20, sample_size: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found for each query, itself left out.

    ``query_ids`` is a condition on ``vec_id``.  Vectors that are null, zero, hold a null
    or non-finite component or differ in length from most take no part.  Score ties go
    to the smaller id; repeated rows count once.
    """
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        "vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    usable = stored(usable, "vectors")
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    usable = usable.where(F.size("embedding") == lengths["n"]).withColumn("vector", F.xxhash64("embedding"))
    # Equal vectors tie, so of each only the k + 1 smallest ids can ever be in a result.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (usable.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1)
                .groupBy("vector").agg(F.min_by("embedding", "vec_id").alias("embedding"), F.min("vec_id").alias("vec_id"),
                                       F.array_sort(F.collect_set("vec_id")).alias("ids")))
    distinct = stored(distinct, "distinct-vectors")
    lists = fit(distinct, distinct.count(), k + 1, sample_size)
    queries = usable.where(query_ids).select("vec_id", "vector").distinct()
    asked = distinct.join(queries.select("vector").distinct(), "vector", "left_semi")

    @F.pandas_udf("int")
    def home(rows: pd.Series) -> pd.Series:
        return pd.Series(lists.distances(_matrix(rows)).argmin(1))

    @F.pandas_udf("limit double, lists array<int>, known array<struct<vector: long, score: double>>")
    def route(rows: pd.Series) -> pd.DataFrame:
        q = _matrix(rows)
        near = np.argsort(lists.distances(q, query=True), 1, kind="stable")[:, :lists.visits]
        if not len(lists.sample):
            return pd.DataFrame({"limit": -np.inf, "lists": list(near.astype(np.int32)), "known": [[]] * len(q)})
        known = lists.nearest_in_sample(q, k + 1)
        scores = np.stack([np.einsum("ij,ij->i", np.broadcast_to(v, (len(at), len(v))), lists.sample[at]) for v, at in zip(q, known)])
        return pd.DataFrame({"limit": scores.min(1) if known.shape[1] > k else -np.inf, "lists": list(near.astype(np.int32)),
                             "known": [list(zip(lists.names[at].tolist(), s.tolist())) for at, s in zip(known, scores)]})

    placed = stored(distinct.select("vector", "embedding", home(F.col("embedding")).alias("list")), "placed-vectors")
    routes = stored(asked.select("vector", "embedding", route(F.col("embedding")).alias("r")).select("vector", "embedding", "r.*"), "routed-queries")
    routed = routes.select("vector", "embedding", "limit", F.explode("lists").alias("list"))
    known = routes.select(F.col("vector").alias("query"), F.explode("known").alias("near")).select("query", "near.*")
    # Large lists are split, and so are the queries that visit one; each pair of parts meets once.
    split = lambda n: F.ceil(F.count(F.lit(1)) / ROWS_TOGETHER).cast("int").alias(n)
    parts = placed.groupBy("list").agg(split("x_parts")).join(routed.groupBy("list").agg(split("q_parts")), "list")
    own = lambda parts: F.pmod(F.xxhash64("vector"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    left = placed.join(F.broadcast(parts), "list").select("list", own("x_parts").alias("x_part"), every("q_parts").alias("q_part"), "vector", "embedding")
    right = routed.join(F.broadcast(parts), "list").select("list", every("x_parts").alias("x_part"), own("q_parts").alias("q_part"), "vector", "embedding", "limit")
    rotation = lists.rotation

    def compare(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        x, names = _matrix(candidates["embedding"]), candidates["vector"].to_numpy()
        for start in range(0, len(queries), 256):
            part = queries.iloc[start:start + 256]
            q = _matrix(part["embedding"])
            if not len(x):
                break
            rows, columns = scan(q, part["limit"].to_numpy(), x, rotation)
            found.append(pd.DataFrame({"query": part["vector"].to_numpy()[rows], "vector": names[columns],
                                       "score": np.einsum("ij,ij->i", q[rows], x[columns])}))
        out = pd.concat(found) if found else pd.DataFrame({"query": [], "vector": [], "score": []})
        out = out.sort_values("score", ascending=False, kind="stable")
        # All that tie with the last one stay: which of them counts depends on their ids.
        last = out.groupby("query")["score"].transform(lambda s: s.iloc[min(k, len(s) - 1)])
        return out[out["score"] >= last]

    keys = ["list", "x_part", "q_part"]
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "query long, vector long, score double")
    pairs = pairs.union(known).groupBy("query", "vector").agg(F.max("score").alias("score"))
    found = pairs.join(distinct.select("vector", "ids"), "vector").select("query", "score", F.explode("ids").alias("vec_id"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    answers = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).join(found, "query").where("vec_id <> query_id")
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (answers.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(r, float) for r in rows]) if len(rows) else np.empty((0, 0))
