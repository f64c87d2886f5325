"""Groups, repeats, shards and nearest vectors against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from raintrace.llm import components, line_dedup, near_duplicates, nearest_vectors, sharding
from raintrace.llm.common import stored


def _texts(seed: int = 1):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    rows = []
    for base in range(12):
        text = rng.choices(words, k=rng.choice([12, 60, 400]))
        for _ in range(rng.choice([1, 3, 9])):
            copy = [rng.choice(words) if rng.random() < 0.04 else w for w in text]
            rows.append(" ".join(copy))
    rows += ["", None, "one", "One", "two words", "two  WORDS\n", rows[0], rows[0]]
    rng.shuffle(rows)
    return list(enumerate(rows, 10))


def _components(rows, words):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j:j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    found = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                    found[i] = found[j] = min(found[i], found[j])
        if all(found[found[i]] == found[i] for i in found):
            break
    return sets, found


def test_near_duplicate_groups_equal_brute_force(documents):
    rows = _texts()
    sets, want = _components(rows, 2)
    got = near_duplicates.group(documents(rows), words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_near_duplicates_of_odd_tables(documents):
    assert near_duplicates.group(documents([])).count() == 0
    rows = near_duplicates.group(documents([(1, "a b"), (1, "a b"), (None, "a b"), (2, "a b")]), words=2).collect()
    assert Counter((r["doc_id"], r["component_id"], r["kept"]) for r in rows) == {(1, 1, True): 2, (2, 1, False): 1, (None, None, True): 1}


def test_documents_with_only_common_shingles_in_common_are_not_compared(documents, monkeypatch):
    """Each text is a long shared form and some words of its own, made up for the test."""
    written = {}

    def keep(df, purpose):
        return written.setdefault(purpose, []).append(stored(df, purpose)) or written[purpose][-1]

    monkeypatch.setattr(near_duplicates, "stored", keep)
    form = " ".join(f"form{i}" for i in range(210))
    rows = [(i, f"{form} " + " ".join(f"own{i}x{j}" for j in range(90))) for i in range(40)]
    assert near_duplicates.group(documents(rows), words=2).where("kept").count() == 40
    assert written["lists"][0].isEmpty()


def test_counting_shingles_holds_one_table():
    """However many batches of texts, made up for the test, a task takes."""
    batch = pa.RecordBatch.from_pydict({"text": ["a b c a b", None, "b c"]})
    tracemalloc.start()
    try:
        parts = list(near_duplicates.bucket_counts(iter([batch] * 3), 2))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    counts = np.concatenate([np.frombuffer(held.as_py(), np.int32) for part in parts for held in part.column("counts")])
    assert [part.column("part")[0].as_py() for part in parts] == list(range(near_duplicates.PARTS))
    assert sorted(counts[counts > 0]) == [3, 3, 6]
    assert peak < 1.5 * counts.nbytes


def test_later_repeats_are_cut(documents):
    line = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passage = [line("p", 20), line("q", 20), "", line("r", 20)]
    rows = [(1, "\n".join([line("a", 9), *passage, line("b", 7)])), (2, "\n".join([line("c", 5), *passage, line("d", 30)])),
            (3, line("p", 20)), (4, None), (5, ""), (6, "\n".join(passage)), (7, "\n".join([line("long", 60), "x", line("long", 60)]))]
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeats(documents(rows)).collect()}
    assert got == dict(rows) | {2: "\n".join([line("c", 5), line("d", 30)]), 6: "", 7: "\n".join([line("long", 60), "x"])}
    assert line_dedup.without_repeats(documents([])).count() == 0


def test_repeats_are_cut_though_earlier_documents_hold_parts(documents):
    a, b = (" ".join(f"{name}{i}" for i in range(30)) for name in "ab")
    got = line_dedup.without_repeats(documents([(1, a), (2, b), (3, f"{a}\n{b}"), (4, f"{a}\n{b}")])).collect()
    assert {r["doc_id"]: (r["text"], r["removed_lines"]) for r in got} == {1: (a, 0), 2: (b, 0), 3: (f"{a}\n{b}", 0), 4: ("", 2)}


def _repeated_lines(rows, min_words):
    """(doc_id, line) of every run that came earlier without overlap, by comparing all runs."""
    seen, found = set(), set()
    for i, text in rows:
        lines = text.split("\n")
        runs = [(a, b) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1) if sum(len(x.split()) for x in lines[a:b]) >= min_words]
        own = {}
        for a, b in runs:
            run = tuple(lines[a:b])
            if run in seen or own.setdefault(run, b) <= a:
                found |= {(i, j) for j in range(a, b)}
        seen |= set(own)
    return found


def test_repeats_are_cut_at_full_length(documents):
    rng = random.Random(3)
    pool = [" ".join(f"{name}{i}" for i in range(n)) for name, n in zip("abcdefgh", (31, 3, 7, 12, 18, 25, 40, 55))]
    rows = [(0, "\n".join([pool[0]] * 5))] + [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 9)))) for i in range(1, 60)]
    cut = _repeated_lines(rows, 50)
    want = {i: "\n".join(x for j, x in enumerate(text.split("\n")) if (i, j) not in cut) for i, text in rows}
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeats(documents(rows)).collect()}
    assert want[0] == "\n".join([pool[0]] * 2) and got == want


def test_shards_are_even_and_keep_copies_together(documents):
    rows = [(i, "same" if i % 3 == 0 else f"text {i // 2}") for i in range(500)] + [(None, None), (7, "text 3")]
    got = sharding.assign(documents(rows), shards=24).collect()
    sizes = Counter(r["shard"] for r in got)
    assert len(got) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in got if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    assert sharding.assign(documents([])).count() == 0


def test_overflow_goes_on_clockwise():
    plan = sharding.fill(np.array([10, 0, 2]), np.array([0, 1, 2]), 3)
    assert plan == [(0, 0, 4, 0, 0), (2, 0, 2, 2, 0), (0, 4, 8, 1, 0), (0, 8, 10, 2, 2)]


def test_nearest_vectors_reach_their_recall(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 32)) * rng.uniform(0.5, 2, (3000, 1)) + 2 * rng.normal(size=(12, 32))[rng.integers(0, 12, 3000)]
    x[100:160] = x[5]  # equal vectors
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(5000, None, 0), (5020, [0.0] * 32, 0), (5040, [float("nan")] * 32, 0), (5060, [1.0], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    got = nearest_vectors.search(vectors, "vec_id % 20 = 0", sample_size=500).collect()
    hits, scores = 0, x @ x.T
    for query in range(0, 3000, 20):
        order = [i for i in np.lexsort((np.arange(3000), -np.round(scores[query], 9))) if i != query][:20]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == query)
        assert [r[0] for r in own] == list(range(1, 21)) and all(abs(s - scores[query, i]) < 1e-9 for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(order))
    assert hits >= 0.95 * 20 * 150 and len(got) == 20 * 150


def test_nearest_vectors_of_few_rows(spark):
    schema = "vec_id long, embedding array<double>"
    assert nearest_vectors.search(spark.createDataFrame([], schema), "true").count() == 0
    got = nearest_vectors.search(spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 1.0])], schema), "vec_id = 1").collect()
    assert [(r["vec_id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"])] == [(2, 1.0), (3, 0.5)]


def test_unlike_documents_with_common_words(documents):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices("abcdefgh", k=rng.choice([3, 8, 14, 60])))) for i in range(150)]
    rows += [(200 + i, rows[i % 50][1] + " z" * (i % 3)) for i in range(60)]
    _, want = _components(rows, 2)
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.group(documents(rows), words=2).collect()} == want


def test_a_long_chain_of_links_takes_few_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "stored", lambda df, purpose: written.append(purpose) or stored(df, purpose))
    links = spark.createDataFrame([(i, i + 1) for i in range(1000)] + [(2000, 2001), (2001, 2000), (3000, 3000)], "a long, b long")
    groups = {}
    for r in components.connected(links).collect():
        groups.setdefault(r["component"], set()).add(r["node"])
    assert sorted(map(sorted, groups.values())) == [list(range(1001)), [2000, 2001]]
    assert written.count("parents") <= 10


def test_shards_do_not_depend_on_the_size_of_parts(documents, monkeypatch):
    rows = documents([(i, f"text {i % 90 if i % 3 else 0}") for i in range(600)] + [(None, None), (601, None)])
    whole = sorted(map(str, sharding.assign(rows, shards=7).collect()))
    monkeypatch.setattr(sharding, "ROWS_TOGETHER", 9)
    assert sorted(map(str, sharding.assign(rows, shards=7).collect())) == whole


def test_scan_keeps_the_nearest_among_similar_vectors():
    """All vectors point the same way but for some noise, so inner products are high throughout."""
    import numpy as np
    from raintrace.llm.nearest_vectors import scan

    rng = np.random.default_rng(3)
    x = rng.normal(size=64) + 0.5 * rng.normal(size=(2000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    scores = x[:50] @ x.T
    limits = np.sort(scores, 1)[:, -21]
    rows, columns = scan(x[:50], limits, x, np.linalg.qr(rng.normal(size=(64, 64)))[0])
    wanted = set(zip(*np.nonzero(scores >= limits[:, None])))
    assert len(wanted & set(zip(rows, columns))) >= 0.99 * len(wanted)
