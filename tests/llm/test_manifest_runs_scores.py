"""Merkle proofs, periodic runs and exact scores against plain loops, on rows made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from raintrace.llm import merkle, periodic_runs, threshold_search


def _digest(*texts) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def _leaf(*fields) -> str:
    return _digest(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def _tree(nodes):
    """The root over ``nodes``, and each one's siblings (left, right) on the way to it."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        upper, wider = [], []
        for i in range(0, len(nodes), 3):
            run = nodes[i:i + 3]
            for k, group in enumerate(groups[i:i + 3]):
                for leaf in group:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            upper.append(_digest(*run))
            wider.append(sum(groups[i:i + 3], []))
        nodes, groups = upper, wider
    return nodes[0], paths


def _expected(rows):
    """(id, leaf) -> (subroot, root, path), for rows (doc_id, text, source)."""
    trees = {}
    for source in sorted({r[2] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted([(r[0] is not None, r[0] or 0, _leaf(r[0], r[1]), r[0]) for r in rows if r[2] == source])
        trees[source] = own, *_tree([leaf for _, _, leaf, _ in own])
    root, upper = _tree([subroot for _, subroot, _ in trees.values()])
    return sorted((str(i), leaf, subroot, root, path + above) for (own, subroot, paths), above in zip(trees.values(), upper)
                  for (_, _, leaf, i), path in zip(own, paths))


@pytest.mark.parametrize("block_levels", [1, 6])
def test_manifest_equals_plain_trees(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "LEVELS", block_levels)
    monkeypatch.setattr(merkle, "BLOCK", 3 ** block_levels)
    rows = [(i, f"text {i}\n", ["a", "a", "a", "é", None][i % 5]) for i in range(60)] + [(60, None, ""), (61, "", "alone"), (None, "no id", "a"), (7, "again", "a"), (7, "again", "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("slot", F.lit(1)).withColumn("tree", F.lit("x"))
    found = merkle.manifest(table, merkle.leaf_digest(F.col("doc_id"), F.col("text"))).collect()
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], [tuple(p) for p in r["path"]]) for r in found) == _expected(rows)


def test_proofs_find_changed_texts(spark):
    table = spark.createDataFrame([(i, f"text {i}", "ab"[i % 2]) for i in range(20)], "doc_id long, text string, source string")
    received = F.when(F.col("doc_id") == 3, "other").otherwise(F.col("text"))
    proofs = merkle.manifest(table, merkle.leaf_digest(F.col("text")), received=merkle.leaf_digest(received))
    wrong = proofs.where(merkle.folded_root(F.col("received"), F.col("path")) != F.col("root"))
    assert [r["doc_id"] for r in wrong.collect()] == [3]
    one = proofs.select(merkle.path_digest(F.col("path")), "path").first()
    assert one[0] == _digest(*[left + right for left, right in one["path"]])
    assert merkle.manifest(table.limit(0), merkle.leaf_digest(F.col("text"))).count() == 0


def _runs(words, least):
    """All maximal periodic stretches, by trying every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = max(start + 1, end + 1)
    return sorted([(s, n, p) for (s, n), p in found.items()], key=lambda r: (r[0], r[2]))


def test_periodic_runs_equal_every_period_tried(monkeypatch):
    monkeypatch.setattr(periodic_runs, "TOGETHER", 50)
    rng = random.Random(5)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(80))]
        if words and rng.random() < 0.5:
            a = rng.randrange(len(words))
            p = 1 + (len(words) - a) // rng.randrange(2, 8)
            words = [words[i] if i < a else words[a + (i - a) % p] for i in range(len(words))]
        least = rng.choice([2, 6, 12])
        assert [tuple(r) for r in periodic_runs.periodic_runs(np.array(words, np.int64), least).tolist()] == _runs(words, least)


def test_runs_of_documents(documents):
    stuck = "so it goes " * 6
    rows = [(1, f"start {stuck}\tend"), (2, None), (3, ""), (4, " \n"), (5, "a b c"), (6, "la " * 50_000), (1, f"start {stuck}\tend")]
    found = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs.with_runs(documents(rows)).collect()}
    assert found == {1: ([(1, 18, 3)], "start so it goes end"), 2: ([], ""), 3: ([], ""), 4: ([], ""), 5: ([], "a b c"), 6: ([(0, 50_000, 1)], "la")}
    assert periodic_runs.with_runs(documents([])).count() == 0


def _best(rows, asked, k):
    """Ranks by scoring every pair."""
    whole = sorted({(i, tuple(int(np.floor(256 * x)) for x in v)) for i, v in rows})
    found = []
    for i, q in whole:
        if asked(i):
            near = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in whole if j != i)[:k]
            found += [(i, rank, j, -score) for rank, (score, j) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("together", [40, 8192])
def test_scores_equal_all_pairs(spark, monkeypatch, together):
    monkeypatch.setattr(threshold_search, "ROWS_TOGETHER", together)
    monkeypatch.setattr(threshold_search, "FIRST_DEPTH", 2)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6) * (i % 7)]) for i in range(300)]
    rows += [(i, [0.5, 0.0, 0.0, 0.0, 0.0, -0.25]) for i in range(300, 360)] + [rows[20]]
    odd = [(900, None), (910, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (920, [float("nan")] * 6), (930, [1.0]), (None, [1.0] * 6), (940, [])]
    table = spark.createDataFrame([(i, v, 0.0) for i, v in rows + odd], "vec_id long, embedding array<double>, score double")
    found = threshold_search.search(table, "vec_id % 10 = 0", k=5)
    assert sorted(map(tuple, found.collect())) == _best(rows, lambda i: i % 10 == 0, 5)


def test_scores_of_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in threshold_search.search(table, "vec_id = 0").collect()] == [(0, 1, 1, 256 * 512)]
    assert threshold_search.search(table.limit(0), "true").count() == 0


def test_search_stops_before_the_lists_end():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-5, 5, (4000, 3))
    vectors[:30] += 200
    lists = np.argsort(vectors, 0, kind="stable")
    read = []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            out = np.asarray(self)[at]
            read.append(out.shape)
            return out

    rows, scores = threshold_search.best(np.array([3, 1, 2]), vectors.view(Watched), lists, 5)
    assert sorted(scores)[::-1] == sorted(vectors @ [3, 1, 2])[::-1][:5] and set(rows) < set(range(30))
    assert sum(shape[0] for shape in read if len(shape) == 2) < 400
