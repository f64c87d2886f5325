"""Tokens, languages, labels, page texts and benchmark passages on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from raintrace.llm import bpe, decontaminate, html_text, language, quality, toxicity

ODD_TEXTS = ["", None, " ", "it's  fine\n\n  é漢字   ab", "a" * 3000, "x " * 3000, "q" + " " * 2500 + "\nb", "\x1c  z\x00"]


@pytest.fixture(scope="module")
def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_long_texts_encode_as_the_library_does(rank_path, monkeypatch):
    monkeypatch.setattr(bpe, "PIECE_CHARS", 50)
    own = bpe.ByteBPE(open(rank_path, "rb").read())
    plain: tiktoken.Encoding = own._encoding
    for text in filter(None, ODD_TEXTS):
        ids = own.encode(text)
        assert ids == plain.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_token_columns_round_trip(spark, documents, rank_path):
    docs = documents(enumerate(ODD_TEXTS))
    rows = {r["doc_id"]: r for r in bpe.encode_digests(docs, rank_path).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert rows[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert rows[0]["n_tokens"] == rows[1]["n_tokens"] == 0
    ids = docs.withColumn("ids", bpe.encode_column(spark, rank_path, F.col("text")))
    back = ids.select("text", bpe.decode_column(spark, rank_path, F.col("ids")).alias("bytes")).collect()
    assert all(bytes(r["bytes"]) == (r["text"] or "").encode() for r in back)


def test_phrases_equal_greedy_parsing():
    samples = (("a", "the cat sat on the mat"), ("b", "le chat est sur le tapis"))
    model = language.LanguageModel(samples)
    text = "the chat sat é sur thé mat " * 3
    clean = " ".join(text.split())
    for column, (_, sample) in enumerate(samples):
        count = at = 0
        while at < len(clean):
            end = at + 1
            while end < len(clean) and clean[at:end + 1] in sample:
                end += 1
            count, at = count + 1, end
        assert model.phrases([model.encode(text)])[0, column] == count


def test_language_sample_reaches_past_a_common_opening(spark):
    letters = lambda i: "".join(chr(97 + int(c)) for c in str(i))
    banner = " ".join(f"banner{letters(i)}" for i in range(300))
    rows = [(i, f"{banner} " + f"own{letters(i)} " * 300, "en") for i in range(60)]
    (lang, sample), = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    own = {w for w in sample.split() if w.startswith("own")}
    assert lang == "en" and len(own) >= 15 and len(sample) <= 16_000


def test_language_of_odd_texts(spark, documents):
    samples = (("en", "the cat and the dog sat on the mat with that hat"), ("fr", "le chat et le chien sont sur le tapis avec ce chapeau"))
    rows = [(1, "the dog sat"), (2, "LE CHIEN ET LE CHAT"), (3, None), (4, "12 !?"), (5, "")]
    found = {r["doc_id"]: r["lang_pred"] for r in language.predict(documents(rows), samples).collect()}
    assert found == {1: "en", 2: "fr", 3: "und", 4: "und", 5: "und"}
    assert language.predict(documents([(1, "a")]), ()).first()["lang_pred"] == "und"


def test_factorization_machine_learns_pairs():
    rng = random.Random(3)
    # Made-up terms: only both together are toxic.
    texts = [" ".join(rng.sample(["zorg", "blim"], rng.randrange(3)) + rng.sample(["one", "two", "three", "four", "five", "six"], 3)) for _ in range(1500)]
    labels = np.array([("zorg" in t) and ("blim" in t) for t in texts], float)
    model = toxicity.train([toxicity.terms(t) for t in texts[:1000]], labels[:1000])
    assert (((toxicity.scores(texts[1000:], model) >= 0.7) == labels[1000:]).mean()) > 0.98
    assert 0 <= toxicity.scores([None], model)[0] <= 1


def test_models_without_labels_score_all_alike(documents):
    docs = documents([(1, "a b"), (2, None)])
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"), F.lit(None).cast("int").alias("quality"))
    assert len({r["score"] for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}) == 1
    assert all(0 <= r["q"] <= 1 for r in quality.with_quality(docs, quality.fit(docs, labels), "q").collect())


def test_neighbour_sums_equal_a_plain_loop(monkeypatch):
    monkeypatch.setattr(quality, "SPAN", 7)
    ids, index = quality.read_terms("One two, two THREE!! four 5 six seven eight two nine"), quality.index_vectors()
    got, want = np.zeros((quality.TERMS, quality.DIM), np.int64), np.zeros((quality.TERMS, quality.DIM), np.int64)
    quality.neighbour_sums(ids, index, got)
    for i, own in enumerate(ids):
        for j in range(max(0, i - 2), min(len(ids), i + 3)):
            for term in own if i != j else ():
                want[term] += index[ids[j][0]] + index[ids[j][1]]
    assert (got == want).all()


def test_page_text_without_its_surroundings():
    lines = [f"Line {i} tells, at some length, what happened on day {i} and why it matters." for i in range(60)]
    extract = html_text.learn(lines, layouts=150)
    page = f"""<nav><a href=/>Home</a> <a href=/a>More</a></nav><script>var x = "<p>no</p>"</script>
        <article><h1>Title &amp; more</h1><p>{lines[1]}<p>{lines[2]}  <b>bold</b>.</article>
        <section class="comments"><div class="comment"><p>First!</p></div></section><footer>&copy; all</footer>"""
    assert list(extract([page, None, "", "<"]))[:3] == [f"Title & more\n{lines[1]}\n{lines[2]} bold.", "", ""]


def test_nothing_is_kept_inside_a_dropped_element():
    kept = html_text.consistent([-1, 0, 1, 0], np.array([0.9, 0.05, 0.7, 0.8]))
    assert kept.tolist() == [True, False, False, True]


def test_passages_are_found_with_edits(documents, spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(400)]
    passages = [(i, " ".join(rng.choices(words, k=40))) for i in range(12)]
    rows = []
    for i, passage in passages:
        edited = list(passage)
        for _ in range(decontaminate.edit_budget(len(passage), 0.05)):
            edited[rng.randrange(len(edited))] = rng.choice(["z", "", "zy"[:1]])
        rows.append((i, " ".join(rng.choices(words, k=200)) + "\n" + "".join(edited).upper() + "\n" + " ".join(rng.choices(words, k=50))))
    rows += [(100, " ".join(rng.choices(words, k=3000))), (101, None), (102, "")]
    benchmark = spark.createDataFrame(passages + [(50, None), (51, "ab")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(documents(rows), benchmark).collect()}
    assert found == {(i, i) for i, _ in passages}
    assert {r["doc_id"] for r in decontaminate.without_leaks(documents(rows), benchmark).collect()} == {100, 101, 102}
