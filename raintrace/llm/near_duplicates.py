"""Near-duplicate documents by their rarest common shingles.

A document's set are its distinct shingles of words.  All sets are put into one order,
the rarest shingles first, in which similar sets have one in common near the start.
There they meet in that shingle's list.  Sketches, the smallest hashes of each set,
estimate how alike they are; the full sets decide.

Equal sets count as one.  Each list first compares its members with a few leaders, and a
set is checked in full against the most similar leader only, which joins groups of near
copies at once.  After that only members of different groups are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raintrace.llm.common import free_shuffles, rows_per_batch, stored
from raintrace.llm.components import connected

SKETCH = 64
SHARP = 256  # values behind the bits that tell apart the members of different groups
ALL_LED = 3  # members of a list that two leaders suffice for
BUCKETS = 1 << 22  # that the counts of shingles are kept for
PARTS = 256  # that the counts are summed up in
RISK = 1e-7  # that a pair at the limit shares less than ``least_shared``
_POWERS = np.cumprod(np.full(4096, 0x100000001B3, np.uint64), dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 63-bit hashes of the distinct runs of ``words`` words.

    Words are what spaces, tabs and line breaks part; A-Z count as a-z.  Fewer words
    make one shingle, none makes an empty set.
    """
    raw = np.frombuffer(f" {text or ''} ".encode().lower(), np.uint8)
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edge = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    first, end = edge[::2], edge[1::2]
    if not len(first):
        return np.empty(0, np.int64)
    body = np.where(blank, 0, raw)[first[0]:end[-1]].astype(np.uint64)
    place = np.arange(first[0], end[-1]) - np.repeat(first, np.diff(np.r_[first, end[-1]]))
    terms = body * _POWERS[place & 4095] * (place // 4096 + 1).astype(np.uint64)
    word = _mixed(np.add.reduceat(terms, first - first[0]) + (end - first).astype(np.uint64))
    count = max(1, len(word) - words + 1)
    out = np.zeros(count, np.uint64)
    for step in range(min(words, len(word))):
        out = _mixed(out + word[step:step + count])
    return np.unique(out >> np.uint64(1)).astype(np.int64)


@lru_cache(maxsize=4096)
def least_shared(size: int, similarity_pct: int) -> int:
    """Of the ``size`` smallest values of a union, how many both sets surely share."""
    share, below = similarity_pct / 100, 0.0
    for shared in range(size + 1):
        below += comb(size, shared) * share ** shared * (1 - share) ** (size - shared)
        if below > RISK:
            return shared
    return size


def bucket_counts(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """(part, counts): how many texts of the ``batches`` have a shingle in each bucket, part by part.

    Several tasks share an executor's memory, so one table is filled in place.
    """
    counts = np.zeros(BUCKETS, np.int32)
    for batch in batches:
        for text in batch.column(0):
            np.add.at(counts, shingles(text.as_py(), words) % BUCKETS, 1)
    if counts.any():
        for part, held in enumerate(counts.reshape(PARTS, -1)):
            yield pa.RecordBatch.from_pydict({"part": np.array([part], np.int32), "counts": [held.tobytes()]})


def shingle_counts(documents: DataFrame, words: int) -> np.ndarray:
    """How common the shingles of each bucket are, in eighths of a power of two.

    The table has a fixed size however many texts there are.
    """

    def total(part: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.frombuffer(x, np.int32).astype(np.int64) for x in part["counts"])
        return pd.DataFrame({"part": part["part"][:1], "counts": [(8 * np.log2(counts + 1)).astype(np.uint16).tobytes()]})

    columns = "part int, counts binary"
    common = np.zeros((PARTS, BUCKETS // PARTS), np.uint16)
    for row in documents.select("text").mapInArrow(lambda batches: bucket_counts(batches, words), columns).groupBy("part").applyInPandas(total, columns).collect():
        common[row["part"]] = np.frombuffer(row["counts"], np.uint16)
    return common.ravel()


def signatures(documents: DataFrame, words: int, similarity_pct: int) -> DataFrame:
    """(doc_id, n_shingles, digest, sketch, bits, rare) per row; the digest stands for the full set.

    ``bits`` has those of 1,024 bits set that one of the ``SHARP`` smallest hashes falls on.
    ``rare`` are the set's rarest shingles in order, as many as it takes to have one of
    each similar set.
    """
    common = shingle_counts(documents, words)

    @F.pandas_udf("n_shingles long, digest long, sketch array<long>, bits array<long>, rare array<long>")
    def signature(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            own = shingles(text, words)
            rare = own[np.argsort(common[own % BUCKETS], kind="stable")[:len(own) - -(-len(own) * similarity_pct // 100) + 1]]
            rows.append((len(own), set_digest(own), own[:SKETCH], bits_of(own[:SHARP], 1024), rare))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "sketch", "bits", "rare"])

    return documents.select("doc_id", signature(F.col("text")).alias("s")).select("doc_id", "s.*")


def bits_of(values: np.ndarray, size: int) -> np.ndarray:
    return np.packbits(np.bincount(values % size, minlength=size) > 0).view(np.int64)


def set_digest(own: np.ndarray) -> int:
    """A hash of the whole sorted set."""
    place = np.arange(1, len(own) + 1).astype(np.uint64)
    return int(np.add.reduce(_mixed(own.astype(np.uint64) + place * np.uint64(0x9E3779B97F4A7C15)), dtype=np.uint64) >> np.uint64(1))


def _listed(sets: DataFrame) -> DataFrame:
    """(value, digest, n, place, members): each set under its rarest shingles, as far as others have them."""
    once = sets.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    rows = sets.select("digest", "doc_id", F.col("n_shingles").cast("int").alias("n"), "rare").join(once, ["digest", "doc_id"], "left_semi").select(
        "digest", "n", F.posexplode("rare").alias("place", "value"))
    shared = Window.partitionBy("value")
    return (rows.withColumns({"x": F.min("digest").over(shared), "y": F.max("digest").over(shared), "members": F.count(F.lit(1)).over(shared)})
            .where("x <> y").groupBy("value", "digest").agg(*[F.first(c).alias(c) for c in ("n", "place", "members")]))


def _level(similarity_pct: int) -> Column:
    """Sizes cut into levels so that similar sets lie in the same one or in neighbours."""
    return F.floor(F.log("n") / F.lit(-np.log(similarity_pct / 100)) if similarity_pct < 100 else F.col("n"))


def _members(lists: DataFrame, *more: Column) -> DataFrame:
    """``lists`` with names for the other side of a join."""
    return lists.select("value", *more, F.col("digest").alias("other"), F.col("n").alias("m"), F.col("place").alias("there"))


def _may_be_alike(similarity_pct: int) -> Column:
    """Whether a set and another can be alike if this is their rarest common value.

    They share no more than what follows the value in either.
    """
    n, m, rest = F.col("n"), F.col("m"), F.least(F.col("n") - F.col("place"), F.col("m") - F.col("there"))
    in_size = F.least(n, m) * 100 >= F.greatest(n, m) * similarity_pct
    shared = F.ceil((n + m) * similarity_pct / (100 + similarity_pct))
    return in_size & (rest >= shared)


def _most_apart(values: int, similarity_pct: int) -> Column:
    """How many of their ``values`` smallest hashes two similar sets can hold that the other doesn't."""
    n, m = F.col("n"), F.col("m")
    shared = F.when(F.greatest(n, m) < values, F.ceil((n + m) * similarity_pct / (100 + similarity_pct))).otherwise(least_shared(values, similarity_pct))
    return F.least(n, F.lit(values)) + F.least(m, F.lit(values)) - 2 * shared


def _with_leaders(lists: DataFrame, similarity_pct: int) -> DataFrame:
    """(digest, other): members of each list with two leaders among the sets of about their size.

    All lists prefer the same sets, so large groups have few leaders.  Lists of up to
    three members are not parted by size, so all their pairs are here.
    """
    level = F.when(F.col("members") <= ALL_LED, -1).otherwise(_level(similarity_pct)).alias("level")
    lists = lists.withColumn("value", F.struct("value", level))
    member = F.struct(F.xxhash64("digest"), "digest", "n", "place")
    leaders = lists.groupBy("value").agg(F.min(member).alias("x"), F.max(member).alias("y")).where("x.digest <> y.digest")
    leaders = _members(leaders.select("value", F.explode(F.array("x", "y")).alias("l")).select("value", "l.*"))
    return (lists.join(leaders, "value").where(F.col("digest") != F.col("other")).where(_may_be_alike(similarity_pct)).select("digest", "other").distinct())


def _across_groups(lists: DataFrame, bits: DataFrame, groups: DataFrame, similarity_pct: int) -> DataFrame:
    """(a, b): members of one list that are in different groups so far and may be alike.

    Members of a list's largest group are compared with the others only, so a group of
    near copies of any size is never compared within itself.  ``bits`` has each set's
    bits, which leave few pairs that are not alike.
    """
    placed = lists.where(F.col("members") > ALL_LED).join(groups.toDF("digest", "component"), "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    homes = (placed.groupBy("value", "component").count().groupBy("value")
             .agg(F.max_by("component", "count").alias("home"), F.count(F.lit(1)).alias("groups"))
             .where(F.col("groups") > 1))
    # Sizes are cut into wide levels; most strangers have all sizes that count in one of them.
    step = max(-np.log(similarity_pct / 100), 0.1)
    level = lambda shift: F.floor((F.log("n") + F.lit(shift * (step + 1e-9))) / F.lit(4 * step))
    placed = stored(placed.join(homes.select("value", "home"), "value").join(bits, "digest").withColumn("level", level(0)), "mixed-lists")
    others = _members(placed, "level", F.col("component").alias("c"), F.col("bits").alias("their_bits"))
    strangers = placed.where("component <> home").withColumn("level", F.explode(F.sequence(level(-1), level(1))))
    # A function over arrays keeps the join's generated code small enough to be compiled.
    apart = F.aggregate(F.zip_with("bits", "their_bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)
    # These lists are small in bytes but take time: keep them on all partitions.
    parts = int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    strangers, others = (side.repartition(parts, "value", "level") for side in (strangers, others))
    return (strangers.join(others, ["value", "level"]).where("component <> c and (c = home or digest < other)").where(_may_be_alike(similarity_pct))
            .where(apart <= _most_apart(SHARP, similarity_pct))
            .select(F.least("digest", "other").alias("a"), F.greatest("digest", "other").alias("b")).distinct())


def _estimated(pairs: DataFrame, sketches: DataFrame, similarity_pct: int) -> DataFrame:
    """(a, b, shared, sure): the pairs whose union's sketch allows enough similarity.

    ``shared`` is the estimated similarity.  Sets that their sketches hold in full are sure.
    """

    @F.pandas_udf("double")
    def estimate(left: pd.Series, right: pd.Series) -> pd.Series:
        def test(x: np.ndarray, y: np.ndarray) -> float:
            both = np.sort(np.concatenate([x, y]))
            twice = np.flatnonzero(both[1:] == both[:-1])
            size = len(both) - len(twice)
            if len(x) < SKETCH and len(y) < SKETCH:
                return len(twice) / size if len(twice) * 100 >= size * similarity_pct else -1.0
            size = min(size, SKETCH)
            shared = int((twice - np.arange(len(twice)) < size).sum())  # among the smallest of the union
            return shared / size if shared >= least_shared(size, similarity_pct) else -1.0
        return pd.Series([test(x, y) for x, y in zip(left, right)], dtype=float)

    side = lambda key: sketches.select(F.col("digest").alias(key), F.col("sketch").alias(f"sketch_{key}"))
    found = pairs.join(side("a"), "a").join(side("b"), "b")
    sure = (F.size("sketch_a") < SKETCH) & (F.size("sketch_b") < SKETCH)
    return found.select("a", "b", estimate("sketch_a", "sketch_b").alias("shared"), sure.alias("sure")).where("shared >= 0")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, similarity_pct: int) -> DataFrame:
    """The pairs (a, b) whose full sets are alike enough; ``sure`` ones need no look at ``texts`` (digest, text)."""

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, left: pd.Series, b: pd.Series, right: pd.Series) -> pd.Series:
        own = lru_cache(maxsize=64)(lambda text: shingles(text, words))
        found = []
        for name, x, other, y in zip(a, left, b, right):
            x, y = own(x), own(y)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            # An id whose rows have several texts brings each of them; only the named sets count.
            found.append(set_digest(x) == name and set_digest(y) == other and shared * 100 >= (len(x) + len(y) - shared) * similarity_pct)
        return pd.Series(found, dtype=bool)

    side = lambda key: texts.select(F.col("digest").alias(key), F.col("text").alias(f"text_{key}"))
    checked = pairs.where("not sure").join(side("a"), "a").join(side("b"), "b").where(alike("a", "text_a", "b", "text_b"))
    return pairs.where("sure").select("a", "b").union(checked.select("a", "b"))


def group(documents: DataFrame, words: int = 5, similarity_pct: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): groups of documents linked by near-duplicates.

    Two documents are linked if their sets' intersection is at least ``similarity_pct``
    per cent of the union.  ``component_id`` is the smallest id reachable over links;
    its document is the one kept.  Documents without words, and rows without an id, are
    linked with nothing and kept.  Rows that repeat an id belong together.
    """
    with rows_per_batch(documents.sparkSession, 1000):  # whole texts, and several arrays for each
        marks = stored(signatures(documents, words, similarity_pct), "signatures")
    usable = marks.where("n_shingles > 0 and doc_id is not null")
    lists = stored(_listed(usable), "lists")
    names = usable.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))

    def only(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.col("a").alias("digest")).union(pairs.select("b")).distinct()

    def estimated(pairs: DataFrame) -> DataFrame:
        sketches = usable.join(only(pairs), "digest", "left_semi").groupBy("digest").agg(F.first("sketch").alias("sketch"))
        return stored(_estimated(pairs, sketches, similarity_pct), "likely-pairs")

    def confirmed(pairs: DataFrame) -> DataFrame:
        # Written first, so that Spark knows its size and leaves the texts in place if it is small.
        needed = stored(names.join(only(pairs.where("not sure")), "digest", "left_semi"), "compared-ids")
        texts = stored(documents.select("doc_id", "text").join(needed, "doc_id"), "compared-texts")
        with rows_per_batch(documents.sparkSession, 1000):  # each row holds two whole texts
            return stored(_confirmed(pairs, texts, words, similarity_pct), "confirmed-pairs")

    free_shuffles(documents.sparkSession)
    likely = estimated(_with_leaders(lists, similarity_pct).toDF("a", "b"))
    first = likely.groupBy("a").agg(F.max(F.struct("shared", "b", "sure")).alias("best")).select("a", "best.b", "best.sure")
    several = usable.groupBy("doc_id").agg(F.min("digest").alias("a"), F.max("digest").alias("z")).where("a <> z").select("doc_id", "a")
    links = confirmed(first).union(usable.join(several, "doc_id").select("a", F.col("digest").alias("b")))
    free_shuffles(documents.sparkSession)
    groups = connected(links)
    of = lambda key: groups.select(F.col("node").alias(key), F.col("component").alias(f"group_{key}"))
    apart = (likely.select("a", "b").join(of("a"), "a", "left").join(of("b"), "b", "left")
             .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    rest = _across_groups(lists, usable.groupBy("digest").agg(F.first("bits").alias("bits")), groups, similarity_pct).union(apart).distinct()
    groups = connected(links.union(confirmed(estimated(rest))))
    named = names.join(groups.toDF("digest", "component"), "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    final = stored(named.join(named.groupBy("component").agg(F.min("doc_id").alias("found")), "component").select("digest", "found"), "set-components")
    return (marks.select("doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("digest")).alias("digest"))
            .join(final, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("found", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(documents: DataFrame, words: int = 5, similarity_pct: int = 80) -> DataFrame:
    """``documents`` with one document of each group."""
    removed = group(documents, words, similarity_pct).where("not kept").select(F.col("doc_id").alias("removed_id")).distinct()
    return documents.join(removed, F.col("doc_id") == F.col("removed_id"), "left_anti")
