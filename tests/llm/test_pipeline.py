"""The corpus pipeline from documents to tokens, on texts of made-up words."""

from __future__ import annotations

import random

import corpus_pipeline
from raintrace.llm import bpe
from raintrace.llm.queries import rank_file

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(rng, count):
    return ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(count)]


def _write(spark, folder, texts, label):
    spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in texts.items()], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, label, 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    question = " ".join(_words(random.Random(5), 60))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return question


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(3)
    passage, own, other, copied = (" ".join(_words(rng, n)) for n in (70, 40, 80, 200))
    question = " ".join(_words(random.Random(5), 60))
    texts = {
        1: f"{passage}\n{other}", 2: f"{own}\n{passage}", 3: passage,  # the passage stays in the first document only
        4: copied, 5: copied.replace(copied.split()[90], "changed"),  # near copies: one stays
        6: f"{' '.join(_words(rng, 30))} {question} {' '.join(_words(rng, 30))}",
        7: None, 8: "", 9: None, 10: " ".join(_words(rng, 40_000)), 11: "été\tمرحبا 你好 🙂"}
    assert _write(spark, scratch, texts, 1) == question
    result = corpus_pipeline.run(spark, scratch)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids"]
    rows = {r["doc_id"]: r for r in result.collect()}
    assert set(rows) == {1, 2, 4, 7, 8, 9, 10, 11}
    assert all(rows[i]["text"] == texts[i] for i in rows if i != 2)
    assert rows[2]["text"].strip() == own and rows[2]["n_chars"] == len(rows[2]["text"])
    with open(rank_file(), "rb") as file:
        decode = bpe.ByteBPE(file.read()).decode
    assert all(decode(r["token_ids"]).decode() == (r["text"] or "") for r in rows.values())


def test_documents_of_bad_quality_go_and_nothing_is_left_to_do(spark, scratch):
    _write(spark, scratch, {i: " ".join(_words(random.Random(i), 30)) for i in range(6)}, 0)
    assert corpus_pipeline.run(spark, scratch).count() == 0  # every later stage runs on an empty table
